SELECT DISTINCT oktmo_code, municipal_formation, municipal_district, region FROM clean
