-- Per categorical column of the validation rows, the groups (five rows or more, NULL values dropped)
-- with the lowest and highest expansion rate, ties by the smaller value text, and the gap between them.
WITH cleaned AS (
    SELECT * REPLACE (
        lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region,
        CASE WHEN isnan(avg_weekly_active_users) OR isinf(avg_weekly_active_users) OR avg_weekly_active_users < 0 THEN NULL ELSE avg_weekly_active_users END AS avg_weekly_active_users,
        CASE WHEN isnan(usage_growth_90d) OR isinf(usage_growth_90d) THEN NULL ELSE usage_growth_90d END AS usage_growth_90d,
        CASE WHEN isnan(champion_engagement_score) OR isinf(champion_engagement_score) THEN NULL ELSE champion_engagement_score END AS champion_engagement_score,
        CASE WHEN isnan(nps_score) OR isinf(nps_score) THEN NULL ELSE nps_score END AS nps_score,
        CASE WHEN isnan(contract_value_t0) OR isinf(contract_value_t0) THEN NULL ELSE contract_value_t0 END AS contract_value_t0,
        CASE WHEN isnan(previous_revenue_change_365d) OR isinf(previous_revenue_change_365d) THEN NULL ELSE previous_revenue_change_365d END AS previous_revenue_change_365d,
        CASE WHEN isnan(health_score) OR isinf(health_score) THEN NULL ELSE health_score END AS health_score,
        CASE WHEN isnan(net_revenue_change_180d) OR isinf(net_revenue_change_180d) THEN NULL ELSE net_revenue_change_180d END AS net_revenue_change_180d)
    FROM account_snapshots WHERE snapshot_date IS NOT NULL
), kept AS (
    SELECT arg_min(row_id, (loaded_at, row_id)) AS row_id, account_id, snapshot_date, account_age_days, seat_count,
           avg_weekly_active_users, usage_growth_90d, feature_adoption_count, champion_engagement_score, support_tickets_90d,
           nps_score, contract_value_t0, renewal_window_days, previous_revenue_change_365d, marketing_touchpoints_90d,
           webinar_attendance_90d, region, industry, plan_tier, segment, has_exec_sponsor, is_sales_touched, multi_product,
           previous_expansion, health_score, account_notes, will_expand_90d, net_revenue_change_180d
    FROM cleaned
    GROUP BY account_id, snapshot_date, account_age_days, seat_count, avg_weekly_active_users, usage_growth_90d,
             feature_adoption_count, champion_engagement_score, support_tickets_90d, nps_score, contract_value_t0,
             renewal_window_days, previous_revenue_change_365d, marketing_touchpoints_90d, webinar_attendance_90d, region,
             industry, plan_tier, segment, has_exec_sponsor, is_sales_touched, multi_product, previous_expansion, health_score,
             account_notes, will_expand_90d, net_revenue_change_180d
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY snapshot_date, row_id) - 1 AS position, count(*) OVER () AS n
    FROM kept WHERE will_expand_90d IS NOT NULL
), split AS (
    SELECT *, CASE WHEN position < floor(0.6 * n) THEN 'train' WHEN position < floor(0.8 * n) THEN 'validation'
                   ELSE 'test' END AS split
    FROM ordered
), val AS (SELECT * FROM split WHERE split = 'validation'
), long AS (
    SELECT 0 AS ord, 'region' AS column_name, CAST(region AS VARCHAR) AS value, will_expand_90d FROM val
    UNION ALL SELECT 1 AS ord, 'industry' AS column_name, CAST(industry AS VARCHAR) AS value, will_expand_90d FROM val
    UNION ALL SELECT 2 AS ord, 'plan_tier' AS column_name, CAST(plan_tier AS VARCHAR) AS value, will_expand_90d FROM val
    UNION ALL SELECT 3 AS ord, 'segment' AS column_name, CAST(segment AS VARCHAR) AS value, will_expand_90d FROM val
    UNION ALL SELECT 4 AS ord, 'has_exec_sponsor' AS column_name, CAST(has_exec_sponsor AS VARCHAR) AS value, will_expand_90d FROM val
    UNION ALL SELECT 5 AS ord, 'multi_product' AS column_name, CAST(multi_product AS VARCHAR) AS value, will_expand_90d FROM val
), g AS (
    SELECT ord, column_name, value, avg(will_expand_90d) AS rate FROM long WHERE value IS NOT NULL
    GROUP BY ord, column_name, value HAVING count(*) >= 5
), r AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rate, value) AS lo,
              row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, value) AS hi,
              count(*) OVER (PARTITION BY column_name) AS groups
    FROM g
)
SELECT l.column_name, l.value AS low_value, l.rate AS low_rate, h.value AS high_value, h.rate AS high_rate, h.rate - l.rate AS gap
FROM r l JOIN r h ON h.column_name = l.column_name AND h.hi = 1
WHERE l.lo = 1 AND l.groups >= 2
ORDER BY l.ord
