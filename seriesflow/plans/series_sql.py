"""DuckDB SQL stating the results of the jobs that SQL can express.

Each constant recomputes one job over the raw tables, registered as views
under their own names, by brute force. The tests run both and compare; the
SQL is a statement of what the Spark job must return, not how it runs.
"""

# Valid labelled lines: trimmed, 97 comma-separated decimal numbers, all finite.
_PARSED_LINES = r"""
parsed_lines AS (
  SELECT line_id, folder, file_name, line_no, value, trimmed, fields,
         list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS nums
  FROM (
    SELECT *, string_split_regex(trimmed, '[ \t\r]*,[ \t\r]*') AS fields
    FROM (SELECT *, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS trimmed FROM series_lines)
  )
),
checked_lines AS (
  SELECT *, CASE
    WHEN value IS NULL OR trimmed = '' THEN 'empty'
    WHEN len(fields) <> 97 THEN 'width'
    WHEN NOT list_bool_and(list_transform(fields, lambda x:
           regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(x, '(?i)[+-]?(nan|inf|infinity)'))) THEN 'number'
    WHEN NOT list_bool_and(list_transform(nums, lambda v: v IS NOT NULL AND isfinite(v))) THEN 'non_finite'
  END AS reason
  FROM parsed_lines
),
valid_lines AS (
  SELECT line_id, folder, nums[1] AS label, nums[2:97] AS features FROM checked_lines WHERE reason IS NULL
),
prepared AS (
  SELECT line_id, folder, CASE WHEN label = -1 THEN 0.0 ELSE label END AS label, features FROM valid_lines
),
train_rows AS (SELECT line_id, label, features FROM prepared WHERE folder = 'train'),
test_rows AS (SELECT line_id, label, features FROM prepared WHERE folder = 'test'),
scored AS (
  SELECT line_id, label, features[67] AS score,
         CASE WHEN features[67] > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM test_rows
)"""

VALID_SERIES_LINES = f"WITH {_PARSED_LINES}\nSELECT line_id, folder, label, features FROM valid_lines"

REJECTED_SERIES_LINES = f"""WITH {_PARSED_LINES}
SELECT line_id, file_name, line_no, value, reason FROM checked_lines WHERE reason IS NOT NULL"""

REMAPPED_SERIES = f"WITH {_PARSED_LINES}\nSELECT line_id, label, features FROM prepared"

THRESHOLDED_SCORES = f"WITH {_PARSED_LINES}\nSELECT line_id, score, prediction FROM scored"

CORRECT_OUTCOMES = f"WITH {_PARSED_LINES}\nSELECT line_id, label, prediction FROM scored WHERE label = prediction"

SCORED_ACCURACY = f"""WITH {_PARSED_LINES}
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) END AS accuracy
FROM scored"""

SCORED_ERROR_RATE = f"""WITH {_PARSED_LINES}
SELECT count(*) AS rows, count(*) FILTER (WHERE label <> prediction) AS wrong,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label <> prediction))::DOUBLE / count(*) END AS error
FROM scored"""

_CONFUSION = r""",
classes AS (SELECT DISTINCT label AS c FROM scored UNION SELECT DISTINCT prediction FROM scored),
cells AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY ALL),
confusion AS (
  SELECT a.c AS label, b.c AS prediction, coalesce(cells.n, 0) AS n
  FROM classes a CROSS JOIN classes b
  LEFT JOIN cells ON cells.label = a.c AND cells.prediction = b.c
),
per_class AS (
  SELECT c AS class, support, tp, fp, total,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         CASE WHEN total - support = 0 THEN 0.0 ELSE fp / (total - support) END AS fpr
  FROM (
    SELECT classes.c,
      (SELECT coalesce(sum(n), 0) FROM confusion WHERE label = classes.c)::DOUBLE AS support,
      (SELECT coalesce(sum(n), 0) FROM confusion WHERE label = classes.c AND prediction = classes.c)::DOUBLE AS tp,
      (SELECT coalesce(sum(n), 0) FROM confusion WHERE prediction = classes.c AND label <> classes.c)::DOUBLE AS fp,
      (SELECT sum(n) FROM confusion)::DOUBLE AS total
    FROM classes
  )
),
per_class_f1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM per_class
)"""

SCORED_CONFUSION = f"WITH {_PARSED_LINES}{_CONFUSION}\nSELECT label, prediction, n FROM confusion"

SCORED_PER_CLASS = f"""WITH {_PARSED_LINES}{_CONFUSION}
SELECT class, support::BIGINT AS support, precision, recall, fpr, f1 FROM per_class_f1"""

SCORED_WEIGHTED = f"""WITH {_PARSED_LINES}{_CONFUSION}
SELECT sum(support * recall) / sum(support) AS accuracy,
       sum(support * precision) / sum(support) AS weighted_precision,
       sum(support * recall) / sum(support) AS weighted_recall,
       sum(support * f1) / sum(support) AS weighted_f1,
       sum(support * fpr) / sum(support) AS weighted_fpr
FROM per_class_f1"""

SCORED_CLASS_COUNTS = f"""WITH {_PARSED_LINES}
SELECT count(*) AS total,
       count(*) FILTER (WHERE label = 1) AS label_1,
       count(*) - count(*) FILTER (WHERE label = 1) AS label_other,
       count(*) FILTER (WHERE prediction = 1) AS predicted_1,
       count(*) - count(*) FILTER (WHERE prediction = 1) AS predicted_other
FROM scored"""

SCORED_ROC_AUC = f"""WITH {_PARSED_LINES},
pairs AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
          FROM scored GROUP BY score),
running AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                      AS neg_below FROM pairs)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM running"""

SCORED_PREVIEW = f"WITH {_PARSED_LINES}\nSELECT line_id, label, prediction FROM scored ORDER BY line_id LIMIT 5"

# Exact 3-NN by brute force: every (query, training) pair, ranked by (distance, id).
_NEIGHBORS = r""",
pairs AS (
  SELECT q.line_id, t.line_id AS neighbor_id, t.label AS neighbor_label,
         list_sum(list_transform(range(1, 97), lambda i: (q.features[i] - t.features[i]) * (q.features[i] - t.features[i]))) AS d2
  FROM {queries} q CROSS JOIN train_rows t
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY d2, neighbor_id) AS rank FROM pairs
),
votes AS (
  SELECT line_id, neighbor_label, count(*) AS c FROM ranked WHERE rank <= 3 GROUP BY ALL
),
predicted AS (
  SELECT line_id, neighbor_label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY c DESC, neighbor_label) AS r FROM votes
  ) WHERE r = 1
)"""

KNN_NEIGHBORS = f"""WITH {_PARSED_LINES}{_NEIGHBORS.format(queries='test_rows')}
SELECT line_id, neighbor_id, sqrt(d2) AS distance, rank::INTEGER AS rank FROM ranked WHERE rank <= 3"""

KNN_PREDICTIONS = f"""WITH {_PARSED_LINES}{_NEIGHBORS.format(queries='test_rows')}
SELECT q.line_id, q.label, p.prediction FROM test_rows q JOIN predicted p USING (line_id)"""

KNN_IN_SAMPLE = f"""WITH {_PARSED_LINES}{_NEIGHBORS.format(queries='train_rows')}
SELECT q.line_id, q.label, p.prediction FROM train_rows q JOIN predicted p USING (line_id)"""

KNN_CONFUSION = f"""WITH {_PARSED_LINES}{_NEIGHBORS.format(queries='test_rows')},
scored_knn AS (SELECT q.label, p.prediction FROM test_rows q JOIN predicted p USING (line_id)),
classes AS (SELECT label AS c FROM train_rows UNION SELECT label FROM test_rows UNION SELECT prediction FROM scored_knn),
cells AS (SELECT label, prediction, count(*) AS n FROM scored_knn GROUP BY ALL)
SELECT a.c AS label, b.c AS prediction, coalesce(cells.n, 0) AS n
FROM classes a CROSS JOIN classes b LEFT JOIN cells ON cells.label = a.c AND cells.prediction = b.c"""

KNN_GENERALIZATION = f"""WITH {_PARSED_LINES}{_NEIGHBORS.format(queries='(SELECT * FROM train_rows UNION ALL SELECT * FROM test_rows)')}
SELECT CASE WHEN p.line_id IN (SELECT line_id FROM train_rows) THEN 'train' ELSE 'test' END AS split,
       count(*) AS rows,
       avg(CASE WHEN q.label = p.prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM predicted p JOIN prepared q USING (line_id)
GROUP BY 1"""

# Sparse points: 'label i:v ...', indices 1..4 strictly increasing, finite values.
_LIBSVM = r"""
tok AS (
  SELECT line_id, string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS t,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed
  FROM sparse_points
),
pairs AS (
  SELECT line_id, trimmed, t[1] AS label_tok, t[2:] AS p,
         list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(t[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM tok
),
libsvm_valid AS (
  SELECT line_id, label_tok::DOUBLE AS label,
         list_transform(range(1, 5), lambda j: coalesce(vals[list_position(idx, j)], 0.0)) AS features
  FROM pairs
  WHERE trimmed <> ''
    AND regexp_full_match(label_tok, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x,
          '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
    AND list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND 4))
    AND list_bool_and(list_transform(range(2, len(idx) + 1), lambda i: idx[i] > idx[i - 1]))
    AND list_bool_and(list_transform(vals, lambda v: isfinite(v)))
)"""

VALID_LIBSVM_POINTS = f"WITH {_LIBSVM}\nSELECT line_id, label, features FROM libsvm_valid"

SPARSE_SPLIT_PARTS = f"""WITH {_LIBSVM}
SELECT line_id,
       CASE WHEN ('0x' || substr(md5('1234:' || line_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.6
            THEN 0 ELSE 1 END::INTEGER AS part
FROM libsvm_valid"""

TEST_LABEL_INDEX = f"""WITH {_PARSED_LINES},
label_order AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::DOUBLE AS label_index
  FROM (SELECT printf('%.1f', label) AS label FROM train_rows) GROUP BY label
)
SELECT t.line_id, t.label, o.label_index
FROM test_rows t LEFT JOIN label_order o ON o.label = printf('%.1f', t.label)"""

DECODED_EVENTS = r"""
SELECT event_id, sender_id, received_at,
       CASE WHEN is_utf8 THEN decode(body) END AS text, is_utf8 AS valid
FROM (SELECT *, TRY(decode(body)) IS NOT NULL AS is_utf8 FROM feed_events)"""

REPLAYED_FEED = f"""WITH {_PARSED_LINES},
candidates AS (
  SELECT line_id, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body_text,
         row_number() OVER (ORDER BY line_id) - 1 AS idx
  FROM checked_lines WHERE reason IS NULL AND folder = 'test'
),
c AS (SELECT count(*) AS c FROM candidates),
seqs AS (
  SELECT s.range AS seq, ('0x' || substr(md5('7:' || s.range::VARCHAR), 1, 8))::BIGINT % c.c AS idx
  FROM range(1000) s, c WHERE c.c > 0
)
SELECT seqs.seq, candidates.line_id, encode(candidates.body_text) AS body
FROM seqs JOIN candidates USING (idx)"""

# Each event once, at its first delivery; the number waiting is a running sum over all sendings and arrivals.
RELAY_DELIVERIES = """WITH events AS (
  SELECT sent_at, min(received_at) AS arrived_at, count(*) AS deliveries
  FROM feed_events GROUP BY event_id, sender_id, sent_at, body
),
timed AS (
  SELECT *, to_timestamp(epoch_us(sent_at) // 3600000000 * 3600) AS hour, epoch_us(arrived_at) - epoch_us(sent_at) AS delay
  FROM events
),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY hour ORDER BY delay) AS share FROM timed),
moves AS (
  SELECT sent_at AS moment, 1 AS step FROM timed WHERE delay > 0
  UNION ALL SELECT arrived_at, -1 FROM timed WHERE delay > 0
  UNION ALL SELECT DISTINCT hour, 0 FROM timed WHERE hour IS NOT NULL
),
levels AS (SELECT moment, sum(step) OVER (ORDER BY moment) AS waiting FROM moves),
peaks AS (SELECT to_timestamp(epoch_us(moment) // 3600000000 * 3600) AS hour, max(waiting)::BIGINT AS peak FROM levels GROUP BY 1)
SELECT hour, count(*) AS events, (sum(deliveries) - count(*))::BIGINT AS repeats,
       min(delay) FILTER (WHERE share >= 0.5) / 1e6 AS delay_p50, min(delay) FILTER (WHERE share >= 0.99) / 1e6 AS delay_p99,
       peak AS peak_waiting, peak > 1000 AS over_capacity
FROM ranked LEFT JOIN peaks USING (hour) GROUP BY hour, peak"""

CLEANED_TRAINING_LINES = f"""WITH {_PARSED_LINES},
copies AS (
  SELECT line_id, label, features,
         EXISTS (SELECT 1 FROM test_rows s WHERE s.features = t.features) AS leaked,
         EXISTS (SELECT 1 FROM train_rows s WHERE s.features = t.features AND s.line_id < t.line_id) AS repeated
  FROM train_rows t
),
sound AS (SELECT * FROM copies WHERE NOT leaked AND NOT repeated),
pairs AS (
  SELECT q.line_id, t.line_id AS other_id, t.label,
         list_sum(list_transform(range(1, 97), lambda i: (q.features[i] - t.features[i]) * (q.features[i] - t.features[i]))) AS d2
  FROM sound q JOIN sound t ON q.line_id <> t.line_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY d2, other_id) AS rank FROM pairs),
votes AS (SELECT line_id, label, count(*) AS c FROM ranked WHERE rank <= 3 GROUP BY ALL),
voted AS (SELECT line_id, arg_min(label, (-c, label)) AS neighbor_label FROM votes GROUP BY line_id)
SELECT l.line_id, c.label, v.neighbor_label,
       CASE WHEN l.reason IS NOT NULL THEN 'invalid' WHEN c.leaked THEN 'leaked' WHEN c.repeated THEN 'repeated'
            WHEN v.neighbor_label <> c.label THEN 'suspect' ELSE 'kept' END AS verdict
FROM checked_lines l LEFT JOIN copies c USING (line_id) LEFT JOIN voted v USING (line_id)
WHERE l.folder = 'train'"""
