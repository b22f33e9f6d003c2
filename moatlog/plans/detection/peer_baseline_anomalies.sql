-- uses: sessions, address_assets
WITH daily AS (
    SELECT srcip, event_date, asset_role, count(DISTINCT dstip) AS unique_dests
    FROM sessions JOIN address_assets ON address = srcip WHERE asset_role IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, count(*) OVER peers AS peer_count, median(unique_dests) OVER peers AS peer_median
    FROM daily WINDOW peers AS (PARTITION BY asset_role, event_date)
), scaled AS (
    SELECT *, median(abs(unique_dests - peer_median)) OVER (PARTITION BY asset_role, event_date) AS peer_mad
    FROM centred
)
SELECT *, (unique_dests - peer_median) / greatest(peer_mad, 1) AS score FROM scaled
