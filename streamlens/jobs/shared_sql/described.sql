-- Each run with the fields of its description as texts, and as integers where they are such.
SELECT *,
    string_split(config, ';') AS texts,
    [try_cast(regexp_extract(field, '^-?[0-9]+$') AS BIGINT) FOR field IN string_split(config, ';')] AS numbers
FROM experiment_runs
