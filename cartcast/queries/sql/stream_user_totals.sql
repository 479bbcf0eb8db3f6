SELECT * FROM user_totals
