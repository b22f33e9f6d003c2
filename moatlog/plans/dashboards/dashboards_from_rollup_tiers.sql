-- uses: forwarded
SELECT * FROM {charted_panels(forwarded)}
