WITH RECURSIVE fresh AS (
    SELECT fresh_cluster_id, count(*) AS device_count, row_number() OVER (ORDER BY fresh_cluster_id) AS turn
    FROM device_store
    WHERE fresh_cluster_id IS NOT NULL
    GROUP BY fresh_cluster_id
), served AS (
    SELECT cluster_id, list(fresh_cluster_id) AS members FROM device_store WHERE cluster_id IS NOT NULL GROUP BY ALL
), wishes AS (
    SELECT *, list_sort([{'loss': -100 * len([1 FOR member IN candidate.members IF member = fresh_cluster_id])
                                  / len(candidate.members),
                          'id': candidate.cluster_id}
                         FOR candidate IN candidates]) AS ranked
    FROM (SELECT *, (SELECT list(served) FROM served) AS candidates FROM fresh)
), turns (turn, taken, overlap_pct) AS (
    SELECT 0::BIGINT, []::BIGINT[], NULL::DOUBLE
    UNION ALL
    SELECT turn, list_append(taken, coalesce(choice.id, list_max(taken) + 1, 0)), abs(choice.loss)
    FROM (
        SELECT wishes.turn, taken, [wish FOR wish IN ranked IF NOT list_contains(taken, wish.id)][1] AS choice
        FROM turns JOIN wishes ON wishes.turn = turns.turn + 1
    )
)
SELECT fresh_cluster_id, taken[-1] AS cluster_id, overlap_pct, device_count FROM fresh JOIN turns USING (turn)
