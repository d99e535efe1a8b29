-- uses: fact_user_actions
SELECT * FROM fact_user_actions
