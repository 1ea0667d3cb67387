-- Each probe once, with its reply as JSON where it is valid.
SELECT *, CASE WHEN json_valid(reply) THEN reply END AS document
FROM (SELECT DISTINCT * FROM probes)
