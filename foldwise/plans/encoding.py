"""Encoding jobs on the labelled/unlabelled tabular pair.

Each job reads ``tab_train`` and ``tab_test`` from a data folder and returns
the encoded long or wide table. The SQL constants state the same results in
plain SQL over the two tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import encoders as enc
from foldwise.plans.common import train_test
from foldwise.sources.tables import HIGH_CARD_NOMS, NOM_COLS


def _train_folds(spark: SparkSession, data_dir: str):
    train, test = train_test(spark, data_dir)
    return enc.mod_folds(train, 5), test


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed (s = 20) out-of-fold target mean of the high-cardinality nominals."""
    train, test = _train_folds(spark, data_dir)
    return enc.oof_encode(train, test, HIGH_CARD_NOMS, enc.smoothed_mean(20.0), "te")


def target_encode_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed (s = 20) target mean, by the other folds for training rows and by all of them for test rows."""
    train, test = _train_folds(spark, data_dir)
    return enc.target_encode_refit(train, test, HIGH_CARD_NOMS)


def target_encode_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold target mean blended with the prior by a sigmoid of the count."""
    train, test = _train_folds(spark, data_dir)
    return enc.oof_encode(train, test, HIGH_CARD_NOMS, enc.sigmoid_blend(1.0, 1.0), "te")


def m_estimate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold m-estimate (m = 10)."""
    train, test = _train_folds(spark, data_dir)
    return enc.oof_encode(train, test, HIGH_CARD_NOMS, enc.m_estimate(10.0), "enc")


def prior_count_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """(S + p_f) / (n + 1) with the prior of the other folds; null is its own value."""
    train, test = _train_folds(spark, data_dir)
    return enc.oof_encode(train, test, HIGH_CARD_NOMS, enc.prior_count(), "enc",
                          null_as_value=True, fold_prior=True)


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered target statistics of nom_5 over three seeded permutations."""
    train, test = train_test(spark, data_dir)
    return enc.ordered_target_encode(train, test, "nom_5", n_perm=3, s=10.0, seed=42)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.woe_encode(train, test, NOM_COLS)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.frequency_encode(train, test, HIGH_CARD_NOMS)


def count_rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.count_rank_encode(train, test, HIGH_CARD_NOMS + ["ord_5"])


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.cross_features(train, test, [("nom_0", "nom_1"), ("nom_3", "ord_1"), ("nom_5", "month")])


def feature_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.feature_hashing(train, test, HIGH_CARD_NOMS, n=64)


def group_aggregate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.group_aggregate_encode(train, test, ["nom_5", "nom_6"], "num_0", "nom_0")


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.binary_encode(train, test, HIGH_CARD_NOMS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.one_hot(train, test, [f"nom_{i}" for i in range(5)])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.ordinal_encode(train, test)


def sum_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return enc.sum_contrast(train, test, [f"nom_{i}" for i in range(5)])


# ----------------------------------------------------------------------------- SQL checks

_TRAIN_LONG = " UNION ALL ".join(
    f"SELECT id, CAST(id % 5 AS INTEGER) AS fold, CAST(target AS DOUBLE) AS y, "
    f"'{c}' AS col, {c} AS val FROM tab_train" for c in HIGH_CARD_NOMS)
_TEST_LONG = " UNION ALL ".join(
    f"SELECT id, '{c}' AS col, {c} AS val FROM tab_test" for c in HIGH_CARD_NOMS)

_OOF_TEMPLATE = """
WITH tr0 AS ({train_long}),
tr AS (SELECT id, fold, y, col, {val} AS val FROM tr0),
te AS (SELECT id, col, {val} AS val FROM ({test_long})),
fold_ids AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
ft AS (SELECT fold, COUNT(*) AS fn, SUM(CAST(target AS DOUBLE)) AS fs
       FROM (SELECT CAST(id % 5 AS INTEGER) AS fold, target FROM tab_train) GROUP BY fold),
pri AS (SELECT f.fold, {prior} AS prior FROM fold_ids f LEFT JOIN ft ON ft.fold = f.fold,
        (SELECT SUM(fn) AS an, SUM(fs) AS asum FROM ft) a),
st AS (SELECT col, val, fold, COUNT(*) AS n, SUM(y) AS s FROM tr WHERE val IS NOT NULL GROUP BY col, val, fold),
tot AS (SELECT col, val, SUM(n) AS tn, SUM(s) AS ts FROM st GROUP BY col, val),
pf AS (SELECT tot.col, tot.val, f.fold, CAST(tot.tn - COALESCE(st.n, 0) AS DOUBLE) AS n,
              tot.ts - COALESCE(st.s, 0) AS s, pri.prior
       FROM tot CROSS JOIN fold_ids f
       LEFT JOIN st ON st.col = tot.col AND st.val = tot.val AND st.fold = f.fold
       JOIN pri ON pri.fold = f.fold),
enc AS (SELECT col, val, fold, {formula} AS e FROM pf)
SELECT tr.id, tr.col AS "column", COALESCE(enc.e, pri.prior) AS {out}
FROM tr JOIN pri ON pri.fold = tr.fold
LEFT JOIN enc ON enc.col = tr.col AND enc.val = tr.val AND enc.fold = tr.fold
UNION ALL
SELECT te.id, te.col, COALESCE(m.e, (SELECT AVG(prior) FROM pri))
FROM te LEFT JOIN (SELECT col, val, AVG(e) AS e FROM enc GROUP BY col, val) m
  ON m.col = te.col AND m.val = te.val
"""

_GLOBAL_PRIOR = "a.asum / a.an"
_FOLD_PRIOR = "(a.asum - COALESCE(ft.fs, 0)) / (a.an - COALESCE(ft.fn, 0))"

TARGET_ENCODE_OOF_SQL = _OOF_TEMPLATE.format(
    train_long=_TRAIN_LONG, test_long=_TEST_LONG, val="val", prior=_GLOBAL_PRIOR,
    formula="(s + 20 * prior) / (n + 20)", out="te")

TARGET_ENCODE_SIGMOID_SQL = _OOF_TEMPLATE.format(
    train_long=_TRAIN_LONG, test_long=_TEST_LONG, val="val", prior=_GLOBAL_PRIOR,
    formula="CASE WHEN n > 0 THEN prior * (1 - 1 / (1 + exp(-(n - 1) / 1.0))) "
            "+ (s / n) * (1 / (1 + exp(-(n - 1) / 1.0))) ELSE prior END", out="te")

M_ESTIMATE_ENCODE_SQL = _OOF_TEMPLATE.format(
    train_long=_TRAIN_LONG, test_long=_TEST_LONG, val="val", prior=_GLOBAL_PRIOR,
    formula="(s + 10 * prior) / (n + 10)", out="enc")

PRIOR_COUNT_ENCODE_OOF_SQL = _OOF_TEMPLATE.format(
    train_long=_TRAIN_LONG, test_long=_TEST_LONG, val="COALESCE(val, '#NULL#')", prior=_FOLD_PRIOR,
    formula="(s + prior) / (n + 1)", out="enc")

FREQUENCY_ENCODE_SQL = f"""
WITH tr AS ({_TRAIN_LONG}), te AS ({_TEST_LONG}),
n AS (SELECT COUNT(*) AS n FROM tab_train),
c AS (SELECT col, val, COUNT(*) AS cnt FROM tr WHERE val IS NOT NULL GROUP BY col, val),
allrows AS (SELECT id, col, val FROM tr UNION ALL SELECT id, col, val FROM te)
SELECT a.id, a.col AS "column", COALESCE(ln(1 + c.cnt / n.n), 0.0) AS freq
FROM allrows a CROSS JOIN n LEFT JOIN c ON c.col = a.col AND c.val = a.val
"""

COUNT_RANK_ENCODE_SQL = """
WITH tr AS (
  SELECT id, 'nom_5' AS col, nom_5 AS val FROM tab_train UNION ALL
  SELECT id, 'nom_6', nom_6 FROM tab_train UNION ALL SELECT id, 'nom_7', nom_7 FROM tab_train UNION ALL
  SELECT id, 'nom_8', nom_8 FROM tab_train UNION ALL SELECT id, 'nom_9', nom_9 FROM tab_train UNION ALL
  SELECT id, 'ord_5', ord_5 FROM tab_train),
te AS (
  SELECT id, 'nom_5' AS col, nom_5 AS val FROM tab_test UNION ALL
  SELECT id, 'nom_6', nom_6 FROM tab_test UNION ALL SELECT id, 'nom_7', nom_7 FROM tab_test UNION ALL
  SELECT id, 'nom_8', nom_8 FROM tab_test UNION ALL SELECT id, 'nom_9', nom_9 FROM tab_test UNION ALL
  SELECT id, 'ord_5', ord_5 FROM tab_test),
c AS (SELECT col, val, COUNT(*) AS cnt FROM tr WHERE val IS NOT NULL GROUP BY col, val),
r AS (SELECT col, val, cnt,
             ROW_NUMBER() OVER (PARTITION BY col ORDER BY cnt DESC, CAST(val AS BLOB)) - 1 AS rnk FROM c),
allrows AS (SELECT id, col, val FROM tr UNION ALL SELECT id, col, val FROM te)
SELECT a.id, a.col AS "column", CAST(COALESCE(r.cnt, 0) AS BIGINT) AS cnt,
       CAST(COALESCE(r.rnk, -1) AS INTEGER) AS rnk
FROM allrows a LEFT JOIN r ON r.col = a.col AND r.val = a.val
"""

WOE_ENCODE_SQL = "WITH tr AS (" + " UNION ALL ".join(
    f"SELECT id, CAST(target AS DOUBLE) AS y, '{c}' AS col, {c} AS val FROM tab_train"
    for c in NOM_COLS) + "), te AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS col, {c} AS val FROM tab_test" for c in NOM_COLS) + """),
s AS (SELECT col, val, SUM(y) AS pos, COUNT(*) AS n, stddev_samp(y) AS sd
      FROM tr WHERE val IS NOT NULL GROUP BY col, val),
t AS (SELECT col, SUM(pos) AS p, SUM(n - pos) AS q FROM s GROUP BY col),
w AS (SELECT s.col, s.val, ln(((pos + 1e-6) / t.p) / ((n - pos + 1e-6) / t.q)) AS woe,
             COALESCE(sd, 0.0) AS tstd FROM s JOIN t ON s.col = t.col),
allrows AS (SELECT id, col, val FROM tr UNION ALL SELECT id, col, val FROM te)
SELECT a.id, a.col AS "column", COALESCE(w.woe, 0.0) AS woe, COALESCE(w.tstd, 0.0) AS tstd
FROM allrows a LEFT JOIN w ON w.col = a.col AND w.val = a.val
"""

ORDINAL_ENCODE_SQL = """
WITH b AS (SELECT id, ord_1, ord_2, ord_3, ord_4, ord_5 FROM tab_train
           UNION ALL SELECT id, ord_1, ord_2, ord_3, ord_4, ord_5 FROM tab_test),
o5 AS (SELECT ord_5, ROW_NUMBER() OVER (ORDER BY CAST(ord_5 AS BLOB)) - 1 AS r
       FROM (SELECT DISTINCT ord_5 FROM b WHERE ord_5 IS NOT NULL))
SELECT id,
  CAST(CASE ord_1 WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2
                  WHEN 'Platinum' THEN 3 WHEN 'Diamond' THEN 4 END AS INTEGER) AS ord_1_enc,
  CAST(CASE ord_2 WHEN 'Cold' THEN 0 WHEN 'Cool' THEN 1 WHEN 'Mild' THEN 2 WHEN 'Warm' THEN 3
                  WHEN 'Hot' THEN 4 WHEN 'Scorching' THEN 5 END AS INTEGER) AS ord_2_enc,
  CAST(CASE WHEN regexp_full_match(ord_3, '[a-z]') THEN ascii(ord_3) - 97 END AS INTEGER) AS ord_3_enc,
  CAST(CASE WHEN regexp_full_match(ord_4, '[A-Z]') THEN ascii(ord_4) - 65 END AS INTEGER) AS ord_4_enc,
  CAST(o5.r AS INTEGER) AS ord_5_enc
FROM b LEFT JOIN o5 USING (ord_5)
"""

ONE_HOT_SQL = "WITH tr AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS col, {c} AS val FROM tab_train" for c in [f"nom_{i}" for i in range(5)]
) + "), te AS (" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS col, {c} AS val FROM tab_test" for c in [f"nom_{i}" for i in range(5)]
) + """),
v AS (SELECT DISTINCT col, val AS level FROM tr WHERE val IS NOT NULL),
k AS (SELECT col, COUNT(*) AS k, MAX(CAST(level AS BLOB)) AS last FROM v GROUP BY col),
voc AS (SELECT v.col, v.level FROM v JOIN k ON v.col = k.col
        WHERE k.k <> 2 OR CAST(v.level AS BLOB) = k.last),
allrows AS (SELECT id, col, val FROM tr UNION ALL SELECT id, col, val FROM te)
SELECT a.id, a.col AS "column", voc.level,
       CASE WHEN a.val = voc.level THEN 1 ELSE 0 END AS indicator
FROM allrows a JOIN voc ON voc.col = a.col
"""

CROSS_FEATURES_SQL = """
WITH k AS (
  SELECT id, 0 AS src, 'nom_0__nom_1' AS pair,
         COALESCE(nom_0, 'nan') || '_' || COALESCE(nom_1, 'nan') AS key_value FROM tab_train UNION ALL
  SELECT id, 0, 'nom_3__ord_1', COALESCE(nom_3, 'nan') || '_' || COALESCE(ord_1, 'nan') FROM tab_train UNION ALL
  SELECT id, 0, 'nom_5__month', COALESCE(nom_5, 'nan') || '_' || COALESCE(CAST(month AS VARCHAR), 'nan') FROM tab_train UNION ALL
  SELECT id, 1, 'nom_0__nom_1', COALESCE(nom_0, 'nan') || '_' || COALESCE(nom_1, 'nan') FROM tab_test UNION ALL
  SELECT id, 1, 'nom_3__ord_1', COALESCE(nom_3, 'nan') || '_' || COALESCE(ord_1, 'nan') FROM tab_test UNION ALL
  SELECT id, 1, 'nom_5__month', COALESCE(nom_5, 'nan') || '_' || COALESCE(CAST(month AS VARCHAR), 'nan') FROM tab_test),
c AS (SELECT pair, key_value, COUNT(*) AS cnt FROM k WHERE src = 0 GROUP BY pair, key_value)
SELECT k.id, k.pair, k.key_value, ln(1 + COALESCE(c.cnt, 1)) AS "cross"
FROM k LEFT JOIN c ON c.pair = k.pair AND c.key_value = k.key_value
"""

GROUP_AGGREGATE_ENCODE_SQL = """
WITH tr AS (SELECT id, 'nom_5' AS key_column, nom_5 AS val, num_0, nom_0 FROM tab_train
            UNION ALL SELECT id, 'nom_6', nom_6, num_0, nom_0 FROM tab_train),
te AS (SELECT id, 'nom_5' AS key_column, nom_5 AS val FROM tab_test
       UNION ALL SELECT id, 'nom_6', nom_6 FROM tab_test),
s AS (SELECT key_column, val, AVG(num_0) AS m, stddev_samp(num_0) AS sd,
             COUNT(DISTINCT nom_0) AS nu FROM tr WHERE val IS NOT NULL GROUP BY key_column, val),
f AS (SELECT tr.key_column, AVG(s.m) AS fm, AVG(s.sd) AS fsd, AVG(s.nu) AS fnu
      FROM tr LEFT JOIN s ON s.key_column = tr.key_column AND s.val = tr.val GROUP BY tr.key_column),
allrows AS (SELECT id, key_column, val FROM tr UNION ALL SELECT id, key_column, val FROM te)
SELECT a.id, a.key_column, COALESCE(s.m, f.fm) AS num_0_mean, COALESCE(s.sd, f.fsd) AS num_0_std,
       CAST(CASE WHEN a.val IS NULL THEN round(f.fnu) ELSE COALESCE(s.nu, 0) END AS BIGINT) AS nom_0_nunique
FROM allrows a JOIN f ON f.key_column = a.key_column
LEFT JOIN s ON s.key_column = a.key_column AND s.val = a.val
"""

BINARY_ENCODE_SQL = f"""
WITH rows_ AS (SELECT 0 AS src, id, col, val FROM ({_TEST_LONG.replace('tab_test', 'tab_train')})
               UNION ALL SELECT 1, id, col, val FROM ({_TEST_LONG})),
firsts AS (SELECT col, val, MIN(src * 1000000000000 + id) AS k FROM rows_ WHERE val IS NOT NULL GROUP BY col, val),
codes AS (SELECT col, val, ROW_NUMBER() OVER (PARTITION BY col ORDER BY k) - 1 AS code FROM firsts),
w AS (SELECT c.col, c.nc, GREATEST(length(bin(c.nc - 1 + h.hn)), 1) AS w
      FROM (SELECT col, COUNT(*) AS nc FROM codes GROUP BY col) c
      JOIN (SELECT col, MAX(CASE WHEN val IS NULL THEN 1 ELSE 0 END) AS hn FROM rows_ GROUP BY col) h
      ON c.col = h.col),
coded AS (SELECT r.id, r.col, CAST(COALESCE(codes.code, w.nc) AS INTEGER) AS code, w.w
          FROM rows_ r JOIN w ON w.col = r.col LEFT JOIN codes ON codes.col = r.col AND codes.val = r.val)
SELECT id, col AS "column", code,
       list_transform(range(w - 1, -1, -1), lambda i: CAST((code >> i) & 1 AS INTEGER)) AS bits
FROM coded
"""

TARGET_ENCODE_REFIT_SQL = f"""
WITH tr AS ({_TRAIN_LONG}), te AS ({_TEST_LONG}),
mu AS (SELECT f.fold, (SELECT AVG(CAST(target AS DOUBLE)) FROM tab_train WHERE id % 5 <> f.fold) AS mu
       FROM (SELECT DISTINCT fold FROM tr) f),
m AS (SELECT f.fold, tr.col, tr.val, COUNT(*) AS n, SUM(y) AS s
      FROM tr JOIN mu f ON tr.fold <> f.fold WHERE val IS NOT NULL GROUP BY f.fold, tr.col, tr.val),
a AS (SELECT col, val, COUNT(*) AS n, SUM(y) AS s FROM tr WHERE val IS NOT NULL GROUP BY col, val),
p AS (SELECT AVG(CAST(target AS DOUBLE)) AS mu FROM tab_train)
SELECT tr.id, tr.col AS "column", COALESCE((m.s + 20 * mu.mu) / (m.n + 20), mu.mu) AS te
FROM tr JOIN mu ON mu.fold = tr.fold LEFT JOIN m ON m.fold = tr.fold AND m.col = tr.col AND m.val = tr.val
UNION ALL
SELECT te.id, te.col, COALESCE((a.s + 20 * p.mu) / (a.n + 20), p.mu)
FROM te CROSS JOIN p LEFT JOIN a ON a.col = te.col AND a.val = te.val
"""

_LOW_LONG = " UNION ALL ".join(f"SELECT id, {source} AS source, 'nom_{i}' AS col, nom_{i} AS val FROM {table}"
                               for i in range(5) for source, table in enumerate(("tab_train", "tab_test")))

SUM_CONTRAST_SQL = f"""
WITH l AS ({_LOW_LONG}),
c AS (SELECT col, val, COUNT(*) AS n FROM l WHERE source = 0 AND val IS NOT NULL GROUP BY col, val),
u AS (SELECT col, val AS usual FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY col ORDER BY n DESC, CAST(val AS BLOB)) = 1),
f AS (SELECT l.id, l.source, l.col, COALESCE(l.val, u.usual) AS val FROM l JOIN u ON u.col = l.col),
v AS (SELECT col, val, ROW_NUMBER() OVER (PARTITION BY col ORDER BY MIN(id)) AS place, COUNT(*) OVER (PARTITION BY col) AS k
      FROM f WHERE source = 0 GROUP BY col, val),
k AS (SELECT DISTINCT col, k FROM v)
SELECT f.id, f.col AS "column",
       list_transform(range(1, k.k), lambda i: CASE WHEN v.place = k.k THEN -1 WHEN v.place = i THEN 1 ELSE 0 END) AS contrast
FROM f JOIN k ON k.col = f.col LEFT JOIN v ON v.col = f.col AND v.val = f.val
"""
