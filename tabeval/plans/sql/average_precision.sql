-- Average precision per classification run and evaluation set: over distinct score thresholds in
-- descending order, the recall gained at each threshold times the precision at it.
WITH s AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY score_id) = 1
), d AS (SELECT * FROM s WHERE score IS NOT NULL AND task = 'classification'), c AS (
    SELECT run_id, eval_set, score, sum(label) AS pos, count(*) AS cnt FROM d GROUP BY run_id, eval_set, score
), r AS (
    SELECT *, sum(pos) OVER w AS tp, sum(cnt) OVER w AS k, sum(pos) OVER (PARTITION BY run_id, eval_set) AS total_pos
    FROM c WINDOW w AS (PARTITION BY run_id, eval_set ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT run_id, eval_set, CASE WHEN max(total_pos) > 0 THEN sum(pos / total_pos * tp / k) END AS average_precision
FROM r GROUP BY run_id, eval_set
