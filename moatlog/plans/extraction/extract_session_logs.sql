-- uses: logged_sessions
SELECT * FROM logged_sessions
