"""Reference SQL (DuckDB dialect) for the ready-made analyses in ``standard``.

Each constant states in plain SQL what one analysis returns, over the tables
registered as views under their own names.  The tests run them on DuckDB and
compare with the Spark results.  Literals are cast to DOUBLE so both engines
do the same floating-point arithmetic at the strict thresholds.
"""

from __future__ import annotations

USABLE_LINES = """
lines AS (
  SELECT *, replace(drug_name, ' ', '') AS item
  FROM rx_lines
  WHERE drug_name IS NOT NULL AND replace(drug_name, ' ', '') <> ''
)"""


def _rules(group: str, support: float, confidence: float, lift: float, basis: str = "pair",
           cohort_filter: bool = True) -> str:
    """Rule SQL for one grouping column (or none) at fixed thresholds."""
    g = f"{group}, " if group else ""
    on_g = f" AND x.{group} = y.{group}" if group else ""
    join_n = f"JOIN n ON n.{group} = p.{group}" if group else "CROSS JOIN n"
    join_f = (f"JOIN f fl ON fl.{group} = p.{group} AND fl.item = p.lhs JOIN f fr ON fr.{group} = p.{group} AND fr.item = p.rhs"
              if group else "JOIN f fl ON fl.item = p.lhs JOIN f fr ON fr.item = p.rhs")
    where_g = f"WHERE {group} IS NOT NULL" if (group and cohort_filter) else ""
    keep = ("pair_count >= ceil(%r::DOUBLE * n_transactions::DOUBLE)" % support if basis == "pair"
            else "lhs_count >= ceil(%r::DOUBLE * n_transactions::DOUBLE)" % support)
    thresholds = f"AND confidence > {confidence!r}::DOUBLE AND lift > {lift!r}::DOUBLE" if confidence is not None else ""
    return f"""
WITH {USABLE_LINES.strip()},
b AS (SELECT DISTINCT {g}rx_id, item FROM lines {where_g}),
n AS (SELECT {g}count(DISTINCT rx_id) AS n FROM b {"GROUP BY " + group if group else ""}),
f AS (SELECT {g}item, count(*) AS c FROM b GROUP BY {g}item),
p AS (
  SELECT {"x." + group + ", " if group else ""}x.item AS lhs, y.item AS rhs, count(*) AS pc
  FROM b x JOIN b y ON x.rx_id = y.rx_id{on_g} AND x.item <> y.item
  GROUP BY ALL
),
r AS (
  SELECT {"p." + group + ", " if group else ""}p.lhs, p.rhs, 1::INTEGER AS n_lhs, 1::INTEGER AS n_rhs,
         n.n::BIGINT AS n_transactions, fl.c::BIGINT AS lhs_count, fr.c::BIGINT AS rhs_count, p.pc::BIGINT AS pair_count,
         p.pc::DOUBLE / n.n::DOUBLE AS support,
         p.pc::DOUBLE / fl.c::DOUBLE AS confidence,
         (n.n::DOUBLE * p.pc::DOUBLE) / (fl.c::DOUBLE * fr.c::DOUBLE) AS lift,
         CASE WHEN p.pc::DOUBLE / fl.c::DOUBLE < 1.0::DOUBLE
              THEN (1.0::DOUBLE - fr.c::DOUBLE / n.n::DOUBLE) / (1.0::DOUBLE - p.pc::DOUBLE / fl.c::DOUBLE) END AS conviction
  FROM p {join_n} {join_f}
)
SELECT * FROM r WHERE {keep} {thresholds}
"""


def _cohort_rules_cte(support: float = 0.01, confidence: float = 0.4) -> str:
    """CTEs b, n, f, rules (per cohort, joint support) and dict (frequent items numbered)."""
    body = _rules("cohort", support, confidence, 1.0).strip()
    body = body.replace("SELECT * FROM r WHERE", ", rules AS (SELECT * FROM r WHERE", 1) + ")"
    return body + f""",
dict AS (
  SELECT f.cohort, f.item, (row_number() OVER (PARTITION BY f.cohort ORDER BY f.item) - 1)::BIGINT AS item_id
  FROM f JOIN n ON n.cohort = f.cohort
  WHERE f.c >= ceil({support!r}::DOUBLE * n.n::DOUBLE)
)"""


BASKETS_PER_COHORT = f"""
WITH {USABLE_LINES.strip()}
SELECT cohort, rx_id, list_sort(list(DISTINCT item)) AS items FROM lines GROUP BY cohort, rx_id
"""

USABLE_LINES_PER_COHORT = f"""
WITH {USABLE_LINES.strip()}
SELECT cohort, count(*)::BIGINT AS n_lines, count(DISTINCT rx_id)::BIGINT AS n_transactions FROM lines GROUP BY cohort
"""

LINES_AND_ITEMS_PER_PRESCRIPTION = f"""
WITH {USABLE_LINES.strip()}
SELECT rx_id, count(*)::BIGINT AS n_lines, count(DISTINCT item)::BIGINT AS n_items FROM lines GROUP BY rx_id
"""

ITEM_SHARE_PER_COHORT = f"""
WITH {USABLE_LINES.strip()},
b AS (SELECT DISTINCT cohort, rx_id, item FROM lines WHERE cohort IS NOT NULL),
n AS (SELECT cohort, count(DISTINCT rx_id) AS n FROM b GROUP BY cohort)
SELECT b.cohort, b.item, count(*)::BIGINT AS count, count(*)::DOUBLE * 100.0::DOUBLE / any_value(n.n)::DOUBLE AS percent
FROM b JOIN n ON n.cohort = b.cohort GROUP BY b.cohort, b.item
"""

LINES_WITHOUT_SPACES = """
SELECT rx_id, clinic_code, line_no, replace(drug_name, ' ', '') AS item FROM rx_lines
"""

JOINT_SUPPORT_RULES = _rules("", 0.005, 0.2, 1.0)
ANTECEDENT_SUPPORT_RULES = _rules("", 0.005, 0.2, 1.0, basis="antecedent")
ALL_PAIR_METRICS = _rules("", 0.0, None, 1.0)
STRONG_RULES = _rules("", 0.005, 0.5, 2.0)

PAIR_AND_ITEM_COUNTS = f"""
SELECT lhs, rhs, pair_count, lhs_count, rhs_count, n_transactions FROM ({ALL_PAIR_METRICS})
"""

FREQUENT_PAIRS = f"""
WITH {USABLE_LINES.strip()},
b AS (SELECT DISTINCT rx_id, item FROM lines),
n AS (SELECT count(DISTINCT rx_id) AS n FROM b)
SELECT [x.item, y.item] AS items, count(*)::BIGINT AS freq
FROM b x JOIN b y ON x.rx_id = y.rx_id AND x.item < y.item
GROUP BY x.item, y.item
HAVING count(*) >= ceil(0.005::DOUBLE * (SELECT n FROM n)::DOUBLE)
"""

FREQUENT_ITEM_IDS = f"""
{_cohort_rules_cte()}
SELECT cohort, item, item_id FROM dict
"""

COHORT_RULE_EDGES = f"""
{_cohort_rules_cte()}
SELECT r.cohort, s.item_id AS source, t.item_id AS target, r.lhs AS source_label, r.rhs AS target_label,
       r.pair_count, r.pair_count::DOUBLE * 100.0::DOUBLE / r.n_transactions::DOUBLE AS support_percent, r.lift
FROM rules r
JOIN dict s ON s.cohort = r.cohort AND s.item = r.lhs
JOIN dict t ON t.cohort = r.cohort AND t.item = r.rhs
"""

COHORT_RULE_NODES = f"""
{_cohort_rules_cte()},
ends AS (SELECT cohort, lhs AS item FROM rules UNION SELECT cohort, rhs FROM rules)
SELECT e.cohort, d.item_id AS id, e.item AS label, f.c::BIGINT AS count,
       f.c::DOUBLE * 100.0::DOUBLE / n.n::DOUBLE AS support_percent
FROM ends e JOIN dict d ON d.cohort = e.cohort AND d.item = e.item
JOIN f ON f.cohort = e.cohort AND f.item = e.item JOIN n ON n.cohort = e.cohort
"""

COHORT_UNDIRECTED_EDGES = f"""
SELECT DISTINCT cohort, least(source, target) AS u, greatest(source, target) AS v FROM ({COHORT_RULE_EDGES})
"""

COHORT_RULES_IN_TWO_OR_MORE = f"""
WITH rules AS ({_rules("cohort", 0.01, 0.4, 1.0)})
SELECT lhs, rhs, count(*)::INTEGER AS n_cohorts, list_sort(list(cohort)) AS cohorts,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence, min(lift) AS min_lift, max(lift) AS max_lift
FROM rules GROUP BY lhs, rhs HAVING count(*) >= 2
"""

_SWEEP_CANDIDATES = _rules("cohort", 0.0, None, 1.0)

GRID_RULES = f"""
WITH cand AS ({_SWEEP_CANDIDATES}),
g AS (SELECT grid_id::INTEGER AS grid_id, support_pct::DOUBLE / 100.0::DOUBLE AS s,
             confidence_pct::DOUBLE / 100.0::DOUBLE AS c FROM threshold_grid)
SELECT cand.cohort, g.grid_id, lhs, rhs, n_lhs, n_rhs, n_transactions, lhs_count, rhs_count, pair_count,
       support, confidence, lift, conviction
FROM cand JOIN g ON cand.pair_count >= ceil(g.s * cand.n_transactions::DOUBLE)
  AND cand.confidence > g.c AND cand.lift > 1.0::DOUBLE
"""

GRID_POINTS_PER_RULE = f"""
SELECT cohort, lhs, rhs, count(*)::INTEGER AS n_points, any_value(confidence) AS confidence, any_value(lift) AS lift
FROM ({GRID_RULES}) GROUP BY cohort, lhs, rhs
"""

GRID_NETWORK_SIZES = f"""
WITH {USABLE_LINES.strip()},
r AS ({GRID_RULES}),
runs AS (SELECT DISTINCT l.cohort, g.grid_id::INTEGER AS grid_id FROM lines l, threshold_grid g WHERE l.cohort IS NOT NULL),
nr AS (SELECT cohort, grid_id, count(*) AS n FROM r GROUP BY ALL),
nn AS (SELECT cohort, grid_id, count(*) AS n FROM (SELECT cohort, grid_id, lhs FROM r UNION SELECT cohort, grid_id, rhs FROM r) GROUP BY ALL),
ne AS (SELECT cohort, grid_id, count(*) AS n FROM (SELECT DISTINCT cohort, grid_id, least(lhs, rhs), greatest(lhs, rhs) FROM r) GROUP BY ALL)
SELECT runs.cohort, runs.grid_id, coalesce(nr.n, 0)::BIGINT AS n_rules, coalesce(nn.n, 0)::BIGINT AS n_nodes,
       coalesce(ne.n, 0)::BIGINT AS n_edges
FROM runs LEFT JOIN nr USING (cohort, grid_id) LEFT JOIN nn USING (cohort, grid_id) LEFT JOIN ne USING (cohort, grid_id)
"""

STREAMED_RULES = _rules("cohort", 0.005, 0.2, 1.0)

FRACTIONAL_GRID = """
SELECT grid_id::INTEGER AS grid_id, support_pct::DOUBLE / 100.0::DOUBLE AS min_support,
       confidence_pct::DOUBLE / 100.0::DOUBLE AS min_confidence
FROM threshold_grid
"""

_FLAGS = (
    "qi_hot, qi_warmth, qi_fair, qi_coolness, qi_cold, flavor_pungency, flavor_sweetness, flavor_sourness, "
    "flavor_bitterness, flavor_saltiness, meridian_liver, meridian_heart, meridian_spleen, meridian_lung, "
    "meridian_kidney, meridian_gb, meridian_si, meridian_li, meridian_st, meridian_ub, meridian_peri, meridian_te"
)

LAST_ATTRIBUTE_ROW_PER_ITEM = f"""
WITH a AS (
  SELECT trim(drug_name, ' \t') AS item, * FROM herb_attributes WHERE upper(trim(drug_name, ' \t')) <> 'DRUGNAME'
)
SELECT item, {_FLAGS}, row_no FROM a QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no DESC) = 1
"""

CLEAN_ATTRIBUTES = f"SELECT item, {_FLAGS} FROM ({LAST_ATTRIBUTE_ROW_PER_ITEM})"

CLEAN_NAMES = """
WITH nm AS (
  SELECT trim(drug_name, ' \t') AS item, type,
         coalesce(replace(trim(latin, ' \t'), ' ', '-'), '') AS latin,
         coalesce(replace(trim(pinyin, ' \t'), ' ', '-'), '') AS pinyin,
         coalesce(replace(trim(kampo, ' \t'), ' ', '-'), '') AS kampo, row_no
  FROM herb_names WHERE upper(trim(type, ' \t')) <> 'TYPE'
)
SELECT item, type, latin, pinyin, kampo FROM nm QUALIFY row_number() OVER (PARTITION BY item ORDER BY row_no DESC) = 1
"""

CLEAN_KEYWORDS = """
SELECT DISTINCT lower(trim(keyword, ' \t')) AS keyword FROM keywords WHERE lower(trim(keyword, ' \t')) <> ''
"""

PRESCRIBED_ITEM_FLAGS = f"""
WITH {USABLE_LINES.strip()},
items AS (SELECT DISTINCT item FROM lines),
a AS ({CLEAN_ATTRIBUTES})
SELECT items.item, {", ".join(f"CASE WHEN a.item IS NULL THEN -1.0::DOUBLE ELSE a.{c} END AS {c}" for c in _FLAGS.split(", "))}
FROM items LEFT JOIN a ON a.item = items.item
"""

PRESCRIBED_ITEM_NAMES = f"""
WITH {USABLE_LINES.strip()},
items AS (SELECT DISTINCT item FROM lines),
nm AS ({CLEAN_NAMES})
SELECT items.item,
       coalesce(nm.latin, '') AS latin, coalesce(nm.pinyin, '') AS pinyin, coalesce(nm.kampo, '') AS kampo,
       CASE WHEN nm.item IS NULL THEN '' ELSE array_to_string(list_transform(
            list_filter([nm.latin, nm.pinyin, nm.kampo], lambda x: x <> ''), lambda x: '"' || x || '"'), ' OR ') END AS search_term_1,
       CASE WHEN nm.item IS NULL THEN '' ELSE items.item END AS search_term_2
FROM items LEFT JOIN nm ON nm.item = items.item
"""

NAMED_ITEM_CATALOG = f"""
WITH nm AS ({CLEAN_NAMES}), a AS ({CLEAN_ATTRIBUTES})
SELECT nm.item, nm.type, nm.latin, nm.pinyin, nm.kampo, {", ".join("a." + c for c in _FLAGS.split(", "))}
FROM nm LEFT JOIN a ON a.item = nm.item
"""

USABLE_TRANSACTION_ITEMS = f"""
WITH {USABLE_LINES.strip()} SELECT rx_id AS txn_id, item FROM lines
"""

_EXPORT_FIELDS = """
fields AS (
  SELECT file_name, line_no, line,
         string_split_regex(trim(line, ' \t' || chr(13)), ' +|,|\t') AS f,
         trim(line, ' \t' || chr(13)) AS stripped
  FROM rx_text
)"""

EXPORT_LINE_FIELDS = f"""
WITH {_EXPORT_FIELDS.strip()}
SELECT file_name, line_no, f[1] AS txn_id, CASE WHEN len(f) >= 5 THEN f[5] END AS item FROM fields
"""

EXPORT_FILE_QUALITY = f"""
WITH {_EXPORT_FIELDS.strip()},
c AS (
  SELECT *, CASE WHEN f[1] = 'rx_no' THEN 'header' WHEN stripped = '' THEN 'blank' WHEN len(f) < 5 THEN 'short'
                 WHEN f[1] = '' OR f[5] = '' THEN 'empty_item' ELSE 'usable' END AS cls
  FROM fields
)
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE cls = 'header')::BIGINT AS n_header,
       count(*) FILTER (WHERE cls = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE cls = 'short')::BIGINT AS n_short,
       count(*) FILTER (WHERE cls = 'empty_item')::BIGINT AS n_empty_item,
       count(*) FILTER (WHERE cls = 'usable')::BIGINT AS n_usable,
       count(DISTINCT f[1]) FILTER (WHERE cls = 'usable')::BIGINT AS n_transactions,
       (count(*) FILTER (WHERE cls = 'usable') - count(DISTINCT line) FILTER (WHERE cls = 'usable'))::BIGINT AS n_repeated
FROM c GROUP BY file_name
"""

EXPORT_FILE_RULES = f"""
WITH {_EXPORT_FIELDS.strip()},
rx_lines AS (
  SELECT file_name AS cohort, f[1] AS rx_id, f[5] AS drug_name FROM fields
  WHERE f[1] <> 'rx_no' AND len(f) >= 5 AND f[1] <> '' AND f[5] <> ''
),
r AS ({_rules("cohort", 0.005, 0.2, 1.0).replace("replace(drug_name, ' ', '')", "drug_name")})
SELECT cohort AS file_name, lhs, rhs, n_lhs, n_rhs, n_transactions, lhs_count, rhs_count, pair_count,
       support, confidence, lift, conviction FROM r
"""

CLEAN_DEDUPLICATED_LINES = """
SELECT DISTINCT rx_id, line_no, cohort, clinic_code, patient_id, issued_at, replace(drug_name, ' ', '') AS item,
       dose_g, batch_id, loaded_at
FROM rx_lines WHERE drug_name IS NOT NULL AND replace(drug_name, ' ', '') <> ''
"""

MERGED_BASKETS = f"""
WITH {USABLE_LINES.strip()}
SELECT cohort, clinic_code, rx_id, list_sort(list(DISTINCT item)) AS items, count(DISTINCT line_no)::BIGINT AS n_lines,
       max(batch_id)::INTEGER AS last_batch
FROM lines GROUP BY cohort, clinic_code, rx_id
"""

WHOLE_BASKETS = f"""
WITH {USABLE_LINES.strip()}
SELECT rx_id, list_sort(list(DISTINCT item)) AS items FROM lines GROUP BY rx_id
"""

WHOLE_RULE_EDGES = f"""
WITH rules AS ({JOINT_SUPPORT_RULES}),
{USABLE_LINES.strip()},
b AS (SELECT DISTINCT rx_id, item FROM lines),
n AS (SELECT count(DISTINCT rx_id) AS n FROM b),
f AS (SELECT item, count(*) AS c FROM b GROUP BY item),
dict AS (SELECT item, (row_number() OVER (ORDER BY item) - 1)::BIGINT AS item_id FROM f
         WHERE c >= ceil(0.005::DOUBLE * (SELECT n FROM n)::DOUBLE))
SELECT s.item_id AS source, t.item_id AS target, r.lhs AS source_label, r.rhs AS target_label, r.pair_count,
       r.pair_count::DOUBLE * 100.0::DOUBLE / r.n_transactions::DOUBLE AS support_percent, r.lift
FROM rules r JOIN dict s ON s.item = r.lhs JOIN dict t ON t.item = r.rhs
"""

NODE_SIZES = f"""
WITH nodes AS ({COHORT_RULE_NODES}),
t AS (
  SELECT cohort, label, CASE WHEN max(support_percent) OVER w > min(support_percent) OVER w
    THEN (support_percent - min(support_percent) OVER w) / (max(support_percent) OVER w - min(support_percent) OVER w)
    ELSE 0.0::DOUBLE END AS t
  FROM nodes WINDOW w AS (PARTITION BY cohort)
)
SELECT cohort, label, 40.0::DOUBLE + 40.0::DOUBLE * t AS size, 12.0::DOUBLE + 8.0::DOUBLE * t AS font_size FROM t
"""

RESULT_PATH_PARTS = r"""
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM result_files WHERE NOT is_dir),
m AS (SELECT *, regexp_matches(file_name, 'S\d{4}p_C\d{2}p') AS tagged,
             regexp_extract(file_name, '^(.*)(S(\d{4})p_C(\d{2})p)(.*)$', ['c', 'tag', 's', 'cf', 'rest']) AS x FROM f)
SELECT path, file_name,
       CASE WHEN tagged THEN x.c END AS collection,
       CASE WHEN tagged THEN regexp_replace(x.rest, '^\.', '') ELSE regexp_extract(file_name, '\.([^.]*)$', 1) END AS extension,
       CASE WHEN tagged THEN x.s::DOUBLE / 10000.0::DOUBLE END AS min_support,
       CASE WHEN tagged THEN x.cf::DOUBLE / 100.0::DOUBLE END AS min_confidence
FROM m
"""

SAVED_EDGE_ENDPOINTS = r"""
WITH f AS (SELECT path, body FROM result_files WHERE NOT is_dir AND ends_with(path, '.edges.txt')),
l AS (SELECT path, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS pos FROM f),
c AS (SELECT path, regexp_replace(line, '\r$', '') AS line, pos FROM l)
SELECT path, try_cast(string_split(line, ' ')[1] AS BIGINT) AS source, try_cast(string_split(line, ' ')[2] AS BIGINT) AS target
FROM c WHERE pos > 1 AND line <> ''
"""


def _tokens(expr: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({expr}), '[^\\p{{L}}\\p{{N}}]+'), lambda x: x <> '')"


_TERMS = f"""
nm AS ({CLEAN_NAMES}),
aliases AS (
  SELECT DISTINCT item, a AS alias FROM (SELECT item, unnest([item, latin, pinyin, kampo]) AS a FROM nm)
  WHERE a IS NOT NULL AND a <> ''
),
kw AS ({CLEAN_KEYWORDS}),
ctx AS (SELECT cohort, unnest(context_terms) AS term FROM cohorts),
terms AS (
  SELECT DISTINCT kind, owner, key FROM (
    SELECT 'alias' AS kind, item AS owner, array_to_string({_tokens("alias")}, ' ') AS key FROM aliases
    UNION ALL SELECT 'keyword', keyword, array_to_string({_tokens("keyword")}, ' ') FROM kw
    UNION ALL SELECT 'context', cohort, array_to_string({_tokens("term")}, ' ') FROM ctx
  ) WHERE key <> ''
),
docs AS (
  SELECT doc_id, {_tokens("coalesce(title, '') || ' ' || coalesce(abstract, '')")} AS t FROM literature
),
grams AS (
  SELECT doc_id, unnest(list_distinct(flatten(
    [[array_to_string(t[i:i + n - 1], ' ') FOR i IN range(1, len(t) - n + 2)] FOR n IN range(1, 9)]
  ))) AS g FROM docs
),
hits AS (SELECT DISTINCT g.doc_id, terms.kind, terms.owner FROM grams g JOIN terms ON terms.key = g.g),
evidence AS (
  SELECT a.owner AS item, k.owner AS keyword, count(DISTINCT a.doc_id)::BIGINT AS n_docs
  FROM hits a JOIN hits k ON a.doc_id = k.doc_id AND a.kind = 'alias' AND k.kind = 'keyword'
  GROUP BY 1, 2
),
cohort_evidence AS (
  SELECT c.owner AS cohort, a.owner AS item, k.owner AS keyword, count(DISTINCT a.doc_id)::BIGINT AS n_docs
  FROM hits a JOIN hits k ON a.doc_id = k.doc_id AND a.kind = 'alias' AND k.kind = 'keyword'
  JOIN hits c ON c.doc_id = a.doc_id AND c.kind = 'context'
  GROUP BY 1, 2, 3
)"""

ITEM_KEYWORD_EVIDENCE = f"WITH {_TERMS.strip()} SELECT item, keyword, n_docs FROM evidence"

COHORT_ITEM_KEYWORD_EVIDENCE = f"WITH {_TERMS.strip()} SELECT cohort, item, keyword, n_docs FROM cohort_evidence"

ITEM_MECHANISM_LISTS = f"""
WITH {_TERMS.strip()}
SELECT item, array_to_string(list_sort(list(DISTINCT keyword)), ',') AS mechanisms FROM evidence GROUP BY item
"""

FREQUENT_ITEM_MECHANISMS = f"""
WITH {_TERMS.strip()},
{USABLE_LINES.strip()},
b AS (SELECT DISTINCT cohort, rx_id, item FROM lines WHERE cohort IS NOT NULL),
n AS (SELECT cohort, count(DISTINCT rx_id) AS n FROM b GROUP BY cohort),
f AS (SELECT cohort, item, count(*) AS c FROM b GROUP BY cohort, item),
mech AS (SELECT cohort, item, array_to_string(list_sort(list(DISTINCT keyword)), ',') AS m FROM cohort_evidence GROUP BY ALL)
SELECT f.cohort, f.item, f.c::BIGINT AS count, coalesce(mech.m, '') AS mechanisms
FROM f JOIN n ON n.cohort = f.cohort LEFT JOIN mech ON mech.cohort = f.cohort AND mech.item = f.item
WHERE f.c >= ceil(0.01::DOUBLE * n.n::DOUBLE)
"""

HERB_PROFILES = f"""
WITH {_TERMS.strip()},
rules AS ({JOINT_SUPPORT_RULES}),
{USABLE_LINES.strip()},
b AS (SELECT DISTINCT rx_id, item FROM lines),
n AS (SELECT count(DISTINCT rx_id) AS n FROM b),
f AS (SELECT item, count(*) AS c FROM b GROUP BY item),
ends AS (SELECT item, count(*) AS k FROM (SELECT lhs AS item FROM rules UNION ALL SELECT rhs FROM rules) GROUP BY item),
mech AS (SELECT item, array_to_string(list_sort(list(DISTINCT keyword)), ',') AS m FROM evidence GROUP BY item)
SELECT f.item, f.c::BIGINT AS count, f.c::DOUBLE * 100.0::DOUBLE / (SELECT n FROM n)::DOUBLE AS percent,
       coalesce(ends.k, 0)::BIGINT AS n_rules, coalesce(mech.m, '') AS mechanisms
FROM f LEFT JOIN ends ON ends.item = f.item LEFT JOIN mech ON mech.item = f.item
"""

ITEM_SHARE_AGAINST_OTHER_COHORTS = f"""
WITH {USABLE_LINES.strip()},
b AS (SELECT DISTINCT cohort, rx_id, item FROM lines WHERE cohort IS NOT NULL),
n AS (SELECT cohort, count(DISTINCT rx_id) AS n FROM b GROUP BY cohort),
f AS (SELECT cohort, item, count(*) AS c FROM b GROUP BY ALL),
r AS (
  SELECT f.cohort, f.item, f.c, f.c::DOUBLE * 100 / n.n AS percent,
         (SELECT coalesce(sum(o.c), 0) FROM f o WHERE o.item = f.item AND o.cohort <> f.cohort) AS oc,
         (SELECT sum(o.n) FROM n o WHERE o.cohort <> f.cohort) AS other_n
  FROM f JOIN n ON n.cohort = f.cohort
)
SELECT cohort, item, c::BIGINT AS count, percent, oc::BIGINT AS other_count, oc::DOUBLE * 100 / other_n AS other_percent,
       percent / nullif(oc::DOUBLE * 100 / other_n, 0) AS ratio
FROM r
"""

RULES_PER_YEAR = f"""
WITH {USABLE_LINES.strip()},
b AS (SELECT DISTINCT cohort, year(issued_at)::INTEGER AS year, rx_id, item FROM lines WHERE cohort IS NOT NULL),
n AS (SELECT cohort, year, count(DISTINCT rx_id) AS n FROM b GROUP BY ALL),
f AS (SELECT cohort, year, item, count(*) AS c FROM b GROUP BY ALL),
p AS (
  SELECT x.cohort, x.year, x.item AS lhs, y.item AS rhs, count(*) AS pc
  FROM b x JOIN b y ON x.cohort = y.cohort AND x.year = y.year AND x.rx_id = y.rx_id AND x.item <> y.item
  GROUP BY ALL
),
r AS (
  SELECT p.cohort, p.year, p.lhs, p.rhs, p.pc::BIGINT AS pair_count, p.pc::DOUBLE / n.n::DOUBLE AS support,
         p.pc::DOUBLE / fl.c::DOUBLE AS confidence,
         (n.n::DOUBLE * p.pc::DOUBLE) / (fl.c::DOUBLE * fr.c::DOUBLE) AS lift
  FROM p JOIN n ON n.cohort = p.cohort AND n.year = p.year
  JOIN f fl ON fl.cohort = p.cohort AND fl.year = p.year AND fl.item = p.lhs
  JOIN f fr ON fr.cohort = p.cohort AND fr.year = p.year AND fr.item = p.rhs
  WHERE p.pc >= ceil(0.01::DOUBLE * n.n::DOUBLE)
),
kept AS (SELECT * FROM r WHERE confidence > 0.4::DOUBLE AND lift > 1.0::DOUBLE)
SELECT k.*, CASE WHEN EXISTS (SELECT 1 FROM n WHERE n.cohort = k.cohort AND n.year = k.year - 1)
                 THEN NOT EXISTS (SELECT 1 FROM kept o WHERE o.cohort = k.cohort AND o.year = k.year - 1
                                  AND o.lhs = k.lhs AND o.rhs = k.rhs) END AS is_new
FROM kept k
"""

GRID_RULES_ANTECEDENT = f"""
WITH scored AS ({_rules("cohort", 0.0, None, 1.0, "antecedent")})
SELECT s.cohort, g.grid_id::INTEGER AS grid_id, s.* EXCLUDE (cohort)
FROM scored s, threshold_grid g
WHERE s.lhs_count >= ceil((g.support_pct / 100.0::DOUBLE) * s.n_transactions::DOUBLE)
  AND s.confidence > g.confidence_pct / 100.0::DOUBLE AND s.lift > 1.0::DOUBLE
"""

_COHORT_BASKETS = f"""
{USABLE_LINES.strip()},
b AS (SELECT DISTINCT cohort, rx_id, item FROM lines WHERE cohort IS NOT NULL),
n AS (SELECT cohort, count(DISTINCT rx_id) AS n FROM b GROUP BY cohort),
f AS (SELECT cohort, item, count(*) AS c FROM b GROUP BY ALL)"""

_COHORT_LINKS = f"""
rules AS ({_rules("cohort", 0.01, 0.4, 1.0)}),
links AS (SELECT DISTINCT cohort, least(lhs, rhs) AS item_1, greatest(lhs, rhs) AS item_2, pair_count, lift FROM rules)"""

MISSING_ITEMS = f"""
WITH {_COHORT_LINKS.strip()}, {_COHORT_BASKETS.strip()}
SELECT b.cohort, b.rx_id, r.rhs AS item, count(*)::BIGINT AS n_rules, max(r.confidence) AS confidence,
       first(r.lhs ORDER BY r.confidence DESC, r.lhs) AS based_on
FROM b JOIN rules r ON r.cohort = b.cohort AND r.lhs = b.item
WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.cohort = b.cohort AND o.rx_id = b.rx_id AND o.item = r.rhs)
GROUP BY b.cohort, b.rx_id, r.rhs
"""

LINKED_TRIPLES = f"""
WITH {_COHORT_LINKS.strip()}, {_COHORT_BASKETS.strip()},
t AS (
  SELECT x.cohort, x.item_1, x.item_2, y.item_2 AS item_3, least(x.pair_count, y.pair_count, z.pair_count) AS m
  FROM links x JOIN links y ON y.cohort = x.cohort AND y.item_1 = x.item_1 AND y.item_2 > x.item_2
  JOIN links z ON z.cohort = x.cohort AND z.item_1 = x.item_2 AND z.item_2 = y.item_2
),
c AS (
  SELECT t.cohort, t.item_1, t.item_2, t.item_3, count(*) AS k
  FROM t JOIN b x ON x.cohort = t.cohort AND x.item = t.item_1
  JOIN b y ON y.cohort = t.cohort AND y.item = t.item_2 AND y.rx_id = x.rx_id
  JOIN b z ON z.cohort = t.cohort AND z.item = t.item_3 AND z.rx_id = x.rx_id
  GROUP BY ALL
)
SELECT cohort, item_1, item_2, item_3, coalesce(k, 0)::BIGINT AS triple_count, m AS min_pair_count
FROM t LEFT JOIN c USING (cohort, item_1, item_2, item_3)
"""

LINKS_IN_LITERATURE = f"""
WITH {_COHORT_LINKS.strip()}, {_TERMS.strip()},
herbs AS (SELECT item_1 AS item FROM links UNION SELECT item_2 FROM links),
own AS (
  SELECT item, array_to_string({_tokens("item")}, ' ') AS key FROM herbs
  UNION SELECT owner, key FROM terms WHERE kind = 'alias'
),
m AS (SELECT DISTINCT doc_id, item FROM grams JOIN own ON own.key = grams.g WHERE own.key <> ''),
d AS (SELECT x.item AS item_1, y.item AS item_2, count(DISTINCT x.doc_id) AS k FROM m x JOIN m y USING (doc_id) GROUP BY ALL)
SELECT cohort, item_1, item_2, pair_count, lift, coalesce(k, 0)::BIGINT AS n_docs FROM links LEFT JOIN d USING (item_1, item_2)
"""

SAVED_LINKS_TODAY = f"""
WITH {_COHORT_BASKETS.strip()},
docs AS (
  SELECT path, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM result_files WHERE NOT is_dir AND path LIKE '%.json'
),
runs AS (
  SELECT path, upper(regexp_extract(j->'data'->>'collection', 'rx_export_(.*?)\\.csv', 1)) AS cohort,
         try_cast(regexp_extract(j->'data'->>'name', 'S(\\d{{4}})p_C(\\d{{2}})p', 1) AS DOUBLE) / 10000 AS s,
         try_cast(regexp_extract(j->'data'->>'name', 'S(\\d{{4}})p_C(\\d{{2}})p', 2) AS DOUBLE) / 100 AS c
  FROM docs WHERE j IS NOT NULL
),
nodes AS (
  SELECT path, d->>'id' AS id, first(d->>'label' ORDER BY i) AS label
  FROM (SELECT path, unnest(l) AS d, generate_subscripts(l, 1) AS i FROM (SELECT path, j->'$.elements.nodes[*].data' AS l FROM docs))
  GROUP BY ALL
),
edges AS (SELECT path, unnest(j->'$.elements.edges[*].data') AS d FROM docs),
e AS (
  SELECT edges.path, x.label AS lhs, y.label AS rhs, (d->>'lift')::DOUBLE AS saved_lift
  FROM edges JOIN nodes x ON x.path = edges.path AND x.id = d->>'source' JOIN nodes y ON y.path = edges.path AND y.id = d->>'target'
),
p AS (
  SELECT x.cohort, x.item AS lhs, y.item AS rhs, count(*) AS k FROM b x JOIN b y ON y.cohort = x.cohort AND y.rx_id = x.rx_id GROUP BY ALL
),
r AS (
  SELECT e.*, runs.cohort, runs.s, runs.c, n.n, fl.c AS lc, coalesce(p.k, 0)::BIGINT AS pair_count,
         (n.n::DOUBLE * coalesce(p.k, 0)::DOUBLE) / (fl.c::DOUBLE * fr.c::DOUBLE) AS lift
  FROM e JOIN runs ON runs.path = e.path AND runs.s IS NOT NULL AND runs.c IS NOT NULL JOIN n ON n.cohort = runs.cohort
  LEFT JOIN f fl ON fl.cohort = n.cohort AND fl.item = e.lhs LEFT JOIN f fr ON fr.cohort = n.cohort AND fr.item = e.rhs
  LEFT JOIN p ON p.cohort = n.cohort AND p.lhs = e.lhs AND p.rhs = e.rhs
)
SELECT path, cohort, lhs, rhs, saved_lift, pair_count, lift,
       coalesce(lift > 1 AND pair_count >= ceil(s * n::DOUBLE) AND pair_count::DOUBLE / lc::DOUBLE > c, false) AS holds
FROM r
"""

COMPLETE_NETWORKS = f"""
WITH {_COHORT_BASKETS.strip()},
ids AS (SELECT cohort, item, c, row_number() OVER (PARTITION BY cohort ORDER BY item) - 1 AS id FROM f),
p AS (
  SELECT x.cohort, x.item AS a, y.item AS b, count(*) AS k
  FROM b x JOIN b y ON y.cohort = x.cohort AND y.rx_id = x.rx_id AND x.item < y.item GROUP BY ALL
),
e AS (
  SELECT cohort, 'node' AS kind, id, item AS label, NULL::BIGINT AS source, NULL::BIGINT AS target, c AS count, NULL::DOUBLE AS lift FROM ids
  UNION ALL
  SELECT p.cohort, 'edge', NULL, NULL, x.id, y.id, p.k, (n.n::DOUBLE * p.k::DOUBLE) / (x.c::DOUBLE * y.c::DOUBLE)
  FROM p JOIN ids x ON x.cohort = p.cohort AND x.item = p.a JOIN ids y ON y.cohort = p.cohort AND y.item = p.b JOIN n ON n.cohort = p.cohort
)
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY kind = 'edge', id, source, target) AS line_no FROM e
"""

_EVIDENCE_QUERIES = {
    "item_mechanisms": ITEM_MECHANISM_LISTS,
    "literature_evidence": COHORT_ITEM_KEYWORD_EVIDENCE,
    "literature_evidence_job": ITEM_KEYWORD_EVIDENCE,
    "enrich_evidence": FREQUENT_ITEM_MECHANISMS,
    "herb_evidence_profile": HERB_PROFILES,
}


def by_query() -> dict[str, str]:
    """Reference SQL keyed by the analysis it checks."""
    return {
        "build_baskets": BASKETS_PER_COHORT,
        "transaction_stats": USABLE_LINES_PER_COHORT,
        "basket_sizes": LINES_AND_ITEMS_PER_PRESCRIPTION,
        "item_frequencies": ITEM_SHARE_PER_COHORT,
        "normalize_items": LINES_WITHOUT_SPACES,
        "pair_rules": JOINT_SUPPORT_RULES,
        "pair_rules_antecedent": ANTECEDENT_SUPPORT_RULES,
        "rule_metrics": ALL_PAIR_METRICS,
        "attach_item_counts": PAIR_AND_ITEM_COUNTS,
        "filter_rules": STRONG_RULES,
        "itemsets_of_size": FREQUENT_PAIRS,
        "item_dictionary": FREQUENT_ITEM_IDS,
        "network_edges": COHORT_RULE_EDGES,
        "network_nodes": COHORT_RULE_NODES,
        "undirected_edges": COHORT_UNDIRECTED_EDGES,
        "cross_cohort_rules": COHORT_RULES_IN_TWO_OR_MORE,
        "threshold_sweep_job": GRID_RULES,
        "sweep_restart_job": GRID_RULES,
        "rule_stability": GRID_POINTS_PER_RULE,
        "cohort_sweep_summary": GRID_NETWORK_SIZES,
        "stream_basket_rules": STREAMED_RULES,
        "stream_item_frequencies": ITEM_SHARE_PER_COHORT,
        "parameter_grid": FRACTIONAL_GRID,
        "latest_per_key": LAST_ATTRIBUTE_ROW_PER_ITEM,
        "read_item_attributes": CLEAN_ATTRIBUTES,
        "read_item_names": CLEAN_NAMES,
        "read_keywords": CLEAN_KEYWORDS,
        "enrich_attributes": PRESCRIBED_ITEM_FLAGS,
        "enrich_names": PRESCRIBED_ITEM_NAMES,
        "item_catalog": NAMED_ITEM_CATALOG,
        "read_transactions_csv": USABLE_TRANSACTION_ITEMS,
        "read_transactions_text": EXPORT_LINE_FIELDS,
        "text_export_quality": EXPORT_FILE_QUALITY,
        "text_export_network_job": EXPORT_FILE_RULES,
        "prescription_ingest_job": CLEAN_DEDUPLICATED_LINES,
        "basket_upsert_job": MERGED_BASKETS,
        "materialize_baskets": WHOLE_BASKETS,
        "write_rules": JOINT_SUPPORT_RULES,
        "write_edges": WHOLE_RULE_EDGES,
        "visual_encoding": NODE_SIZES,
        "parse_run_path": RESULT_PATH_PARTS,
        "read_edge_list": SAVED_EDGE_ENDPOINTS,
        "cohort_signature_herbs": ITEM_SHARE_AGAINST_OTHER_COHORTS,
        "yearly_rules": RULES_PER_YEAR,
        "antecedent_sweep_job": GRID_RULES_ANTECEDENT,
        "herb_suggestion_job": MISSING_ITEMS,
        "linked_triples": LINKED_TRIPLES,
        "pair_literature_job": LINKS_IN_LITERATURE,
        "published_link_check_job": SAVED_LINKS_TODAY,
        "full_network_export_job": COMPLETE_NETWORKS,
        **_EVIDENCE_QUERIES,
    }
