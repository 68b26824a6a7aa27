SELECT source_file, line_no, section, code, substance, oktmo_code, year, value FROM clean
