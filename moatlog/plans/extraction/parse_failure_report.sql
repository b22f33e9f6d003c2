-- uses: sender_failures
SELECT * FROM sender_failures
