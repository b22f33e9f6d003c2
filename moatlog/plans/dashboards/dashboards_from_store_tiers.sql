-- uses: stored_traffic
WITH eligible AS (
    SELECT * FROM stored_traffic
    WHERE subtype = 'forward' AND policytype = 'policy' AND logid IS DISTINCT FROM '0000000020'
        AND direction IS NOT NULL
)
SELECT * FROM {charted_panels(eligible)}
