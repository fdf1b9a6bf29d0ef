-- Standardized mean shift of each profiled feature between train and validation or test: the absolute
-- mean difference over the train population std (or over the largest absolute mean when that std is zero),
-- with at least five values on each side; the top three per split, ties by feature name.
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
), long AS (
    SELECT split, 'seat_count' AS feature, CAST(seat_count AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'avg_weekly_active_users' AS feature, CAST(avg_weekly_active_users AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'usage_growth_90d' AS feature, CAST(usage_growth_90d AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'champion_engagement_score' AS feature, CAST(champion_engagement_score AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'nps_score' AS feature, CAST(nps_score AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'contract_value_t0' AS feature, CAST(contract_value_t0 AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'support_tickets_90d' AS feature, CAST(support_tickets_90d AS DOUBLE) AS v FROM split
    UNION ALL SELECT split, 'feature_adoption_count' AS feature, CAST(feature_adoption_count AS DOUBLE) AS v FROM split
), stats AS (
    SELECT split, feature, avg(v) AS m, stddev_pop(v) AS sd, count(v) AS n FROM long WHERE v IS NOT NULL GROUP BY split, feature
), d AS (
    SELECT s.split, s.feature,
           abs(s.m - t.m) / CASE WHEN t.sd > 0 AND isfinite(t.sd) THEN t.sd ELSE greatest(abs(t.m), abs(s.m), 1e-6) END AS drift
    FROM stats s JOIN stats t ON t.feature = s.feature AND t.split = 'train'
    WHERE s.split IN ('validation', 'test') AND s.n >= 5 AND t.n >= 5
)
SELECT split, CAST(row_number() OVER (PARTITION BY split ORDER BY drift DESC, feature) AS INTEGER) AS rank, feature, drift
FROM d QUALIFY rank <= 3
