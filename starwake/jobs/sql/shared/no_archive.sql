archive AS (FROM main.change_feed WHERE false)
