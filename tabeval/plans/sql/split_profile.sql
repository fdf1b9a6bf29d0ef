-- Profile of each split of the cleaned, copy-free labelled snapshots (60/20/20 by snapshot_date, row_id):
-- rows, raw columns, NULL cells over them, date range, expansion positives and rate, revenue mean and std.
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
    SELECT arg_min(row_id, (loaded_at, row_id)) AS row_id, arg_min(batch_id, (loaded_at, row_id)) AS batch_id,
           min(loaded_at) AS loaded_at, account_id, snapshot_date, account_age_days, seat_count,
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
    SELECT *, row_number() OVER (ORDER BY snapshot_date, row_id) - 1 AS _pos, count(*) OVER () AS _n
    FROM kept WHERE will_expand_90d IS NOT NULL
), split AS (
    SELECT * EXCLUDE (_pos, _n),
           CASE WHEN _pos < floor(0.6 * _n) THEN 'train' WHEN _pos < floor(0.8 * _n) THEN 'validation' ELSE 'test' END AS split
    FROM ordered
), nulls AS (
    UNPIVOT (SELECT split, count(*) - count(COLUMNS(* EXCLUDE (split))) FROM split GROUP BY split)
    ON COLUMNS(* EXCLUDE (split)) INTO NAME column_name VALUE null_cells
), missing AS (SELECT split, CAST(sum(null_cells) AS BIGINT) AS missing_cells FROM nulls GROUP BY split)
SELECT s.split, count(*) AS rows, CAST(30 AS INTEGER) AS columns, any_value(m.missing_cells) AS missing_cells,
       min(s.snapshot_date) AS min_date, max(s.snapshot_date) AS max_date,
       CAST(sum(s.will_expand_90d) AS BIGINT) AS positives, avg(s.will_expand_90d) AS positive_rate,
       avg(s.net_revenue_change_180d) AS revenue_mean, stddev_pop(s.net_revenue_change_180d) AS revenue_std
FROM split s JOIN missing m ON m.split = s.split
GROUP BY s.split
