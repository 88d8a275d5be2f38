WITH a AS (SELECT label, arg_min(vec_id, vec_id) AS avid FROM embeddings WHERE label IS NOT NULL GROUP BY label),
     anchors AS (SELECT a.label, e.vec_id AS avid, e.embedding AS av FROM a JOIN embeddings e ON e.vec_id = a.avid),
     s AS (SELECT e.vec_id, anchors.label, anchors.avid,
                  CASE WHEN len(e.embedding) = len(anchors.av) AND list_dot_product(e.embedding::DOUBLE[], e.embedding::DOUBLE[]) > 0
                       THEN list_cosine_similarity(e.embedding::DOUBLE[], anchors.av::DOUBLE[]) END AS sim
           FROM embeddings e, anchors),
     b AS (SELECT vec_id, label, sim, row_number() OVER (PARTITION BY vec_id ORDER BY sim DESC NULLS LAST, avid) AS rn FROM s)
SELECT vec_id, CASE WHEN sim IS NOT NULL THEN CAST(label AS VARCHAR) END AS anchor_label, sim AS similarity FROM b WHERE rn = 1
