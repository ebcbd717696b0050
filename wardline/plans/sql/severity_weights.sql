SELECT * FROM (VALUES ('critical', 20), ('high', 10), ('medium', 5), ('low', 2))
    AS weights (severity, weight)
