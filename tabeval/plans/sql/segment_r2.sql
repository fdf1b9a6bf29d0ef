-- R squared (against the population variance), mean label and mean prediction of regression runs on
-- validation per value of region, plan_tier and segment of the cleaned snapshots; groups with under
-- five rows or a label population std below one are left out.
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
), s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (
    SELECT s.run_id, s.label, s.score, k.region, k.plan_tier, k.segment
    FROM s JOIN kept k ON k.row_id = s.row_id
    WHERE s.score IS NOT NULL AND s.task = 'regression' AND s.eval_set = 'validation'
), long AS (
    SELECT run_id, label, score, 'region' AS column_name, CAST(region AS VARCHAR) AS value FROM d
    UNION ALL SELECT run_id, label, score, 'plan_tier', CAST(plan_tier AS VARCHAR) FROM d
    UNION ALL SELECT run_id, label, score, 'segment', CAST(segment AS VARCHAR) FROM d
)
SELECT run_id, column_name, value, count(*) AS rows,
       1 - avg((label - score) * (label - score)) / var_pop(label) AS r2, avg(label) AS mean_label, avg(score) AS mean_score
FROM long GROUP BY run_id, column_name, value
HAVING count(*) >= 5 AND stddev_pop(label) >= 1
