-- The location of every session address that has one.
-- uses: session_addresses, places
SELECT * FROM session_addresses JOIN places ON bits BETWEEN first_bits AND last_bits
