-- uses: user_sessions
SELECT tg_id, started_at, ended_at, actions FROM user_sessions
