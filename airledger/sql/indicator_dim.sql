SELECT DISTINCT code, indicator FROM clean
