-- The scorecard with its two rates graded.
SELECT
    *,
    ['low', 'mid', 'good'][1 + (COLUMNS('^pct_.*') >= 50)::INTEGER + (COLUMNS('^pct_.*') >= 70)::INTEGER]
        AS "\0_band"
FROM agent_scorecard
