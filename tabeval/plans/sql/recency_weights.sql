-- Half-life recency weights of the train rows (365 days), scaled to mean one: age is whole days from a
-- row's snapshot_date to the latest train snapshot_date.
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
), train AS (
    SELECT row_id, CAST(date_diff('day', CAST(snapshot_date AS DATE), CAST(max(snapshot_date) OVER () AS DATE)) AS BIGINT) AS age_days
    FROM split WHERE split = 'train'
), raw AS (SELECT row_id, age_days, pow(0.5, coalesce(age_days, 0) / 365.0) AS w FROM train)
SELECT row_id, age_days, w / avg(w) OVER () AS weight FROM raw
