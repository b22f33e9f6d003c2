-- uses: user_agents
SELECT * FROM user_agents
