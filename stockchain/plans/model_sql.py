"""Reference SQL for the model and the report, written for DuckDB.

Each constant is a complete query over the input tables registered as views
under their own names, with the default options (``as_of`` 2024-06-30,
history 66 months, fill 36 months).  The SQL follows the definitions
literally: it builds the whole label grid and compares labels as text, so it
checks the closed forms that the Spark plans use.  The tests compare every
job with its SQL.

``chain`` builds the common ``WITH`` clause for other sources and dates.
"""

from __future__ import annotations

import datetime as _dt

# Full-match pattern of a movement time: year, separator, month, separator,
# day, hour, minute, second.
_TIME_PATTERN = (r"^([0-9]{4})([/-])([0-9]{1,2})([/-])([0-9]{1,2}) "
                 r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


def _month_start(day: _dt.date, back: int) -> str:
    total = day.year * 12 + day.month - 1 - back
    return _dt.date(total // 12, total % 12 + 1, 1).isoformat()


def chain(movements: str = "material_movements", stock: str = "material_stock",
          as_of: str = "2024-06-30", history_months: int = 66, fill_months: int = 36,
          lookback_months: int = 66) -> str:
    """The ``WITH`` clause shared by the model queries (ends with a comma)."""
    day = _dt.date.fromisoformat(as_of)
    t = _month_start(day, 0)
    lo = _month_start(day, history_months)
    fill = _month_start(day, fill_months)
    dormant_lo = _month_start(day, lookback_months)
    return f"""
WITH
raw AS (
  SELECT id, item_cd, item_desc, insert_datetime, quantity,
         regexp_extract(insert_datetime, '{_TIME_PATTERN}',
                        ['y','s1','m','s2','d','h','mi','sec']) AS p
  FROM {movements}),
fields AS (
  SELECT id, item_cd, item_desc, insert_datetime, quantity,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.y AS INTEGER) END AS y,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.m AS INTEGER) END AS m,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.d AS INTEGER) END AS d,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.h AS INTEGER) END AS h,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.mi AS INTEGER) END AS mi,
         CASE WHEN p.y <> '' AND p.s1 = p.s2 THEN TRY_CAST(p.sec AS INTEGER) END AS sec
  FROM raw),
parsed AS (
  SELECT id, item_cd, item_desc, insert_datetime, quantity,
         CASE WHEN y >= 1 AND m BETWEEN 1 AND 12 AND h <= 23 AND mi <= 59 AND sec <= 59
               AND d BETWEEN 1 AND (CASE WHEN m = 2 THEN
                        (CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END)
                      WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END)
              THEN make_date(y, m, 1) END AS month
  FROM fields),
valid AS (
  SELECT id, item_cd, item_desc, month, quantity FROM parsed
  WHERE quantity IS NOT NULL AND month IS NOT NULL),
win AS (
  SELECT * FROM valid WHERE month BETWEEN DATE '{lo}' AND DATE '{t}'),
hs AS (
  SELECT id, max(item_cd) AS item_cd, max(item_desc) AS item_desc, max(month) AS month,
         max(quantity) AS quantity
  FROM win GROUP BY id),
demand AS (
  SELECT item_cd, month, CAST(sum(CAST(quantity AS DECIMAL(38,6))) AS DOUBLE) AS quantity
  FROM hs GROUP BY item_cd, month),
items AS (SELECT DISTINCT item_cd FROM hs),
spine AS (
  SELECT item_cd, CAST(g.generate_series AS DATE) AS month
  FROM items CROSS JOIN generate_series(DATE '{fill}', DATE '{t}', INTERVAL 1 MONTH) AS g),
series AS (
  SELECT item_cd, month, sum(quantity) AS quantity
  FROM (SELECT item_cd, month, quantity FROM demand
        UNION ALL SELECT item_cd, month, 0.0 FROM spine)
  GROUP BY item_cd, month),
peaks AS (SELECT item_cd, max(quantity) AS peak FROM series GROUP BY item_cd),
grid0 AS (SELECT item_cd, peak, CAST(ceil(peak) AS BIGINT) AS c FROM peaks),
grid AS (
  SELECT item_cd, peak,
         CAST(CASE WHEN c <= 1200 THEN 10 WHEN c <= 12000 THEN 100 WHEN c <= 120000 THEN 1000
                   ELSE 10000 END AS BIGINT) AS width,
         c
  FROM grid0),
grid2 AS (SELECT item_cd, peak, width, greatest(c // width, 0) AS top_state FROM grid),
states AS (
  SELECT s.item_cd, s.month, s.quantity, g.width, g.top_state,
         CAST(least(greatest(floor(s.quantity / g.width), 0), g.top_state) AS BIGINT) AS state_index
  FROM series s JOIN grid2 g USING (item_cd)),
labelled AS (
  SELECT *, repeat('Z', CAST(state_index // 26 AS INTEGER)) || chr(CAST(65 + state_index % 26 AS INTEGER)) AS status,
         (state_index + 1) * width AS upper
  FROM states),
ordered AS (
  SELECT *, lead(month) OVER w AS next_month, lead(state_index) OVER w AS next_index,
         lead(status) OVER w AS next_status
  FROM labelled WINDOW w AS (PARTITION BY item_cd ORDER BY month)),
trans AS (
  SELECT item_cd, month, state_index AS from_index, status AS from_status,
         next_index AS to_index, next_status AS to_status
  FROM ordered WHERE next_month IS NOT NULL),
space AS (
  SELECT item_cd, CAST(i.generate_series AS BIGINT) AS state_index, top_state
  FROM grid2 CROSS JOIN generate_series(0, top_state) AS i),
space_labels AS (
  SELECT item_cd, state_index, top_state,
         repeat('Z', CAST(state_index // 26 AS INTEGER)) || chr(CAST(65 + state_index % 26 AS INTEGER)) AS status,
         repeat(chr(CAST(65 + state_index % 26 AS INTEGER)), CAST(state_index // 26 + 1 AS INTEGER)) AS list_label
  FROM space),
scounts AS (
  SELECT item_cd, status, CAST(sum(seen) + sum(prior) AS BIGINT) AS count
  FROM (SELECT item_cd, from_status AS status, 1 AS seen, 0 AS prior FROM trans
        UNION ALL SELECT item_cd, list_label, 0, top_state FROM space_labels)
  GROUP BY item_cd, status),
tcounts AS (
  SELECT item_cd, status_head, status_tail, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT item_cd, from_status AS status_head, to_status AS status_tail FROM trans
        UNION ALL
        SELECT a.item_cd, a.list_label, b.list_label
        FROM space_labels a JOIN space_labels b USING (item_cd))
  GROUP BY item_cd, status_head, status_tail),
matrix AS (
  SELECT t.item_cd, t.status_head AS xAxis, t.status_tail AS yAxis,
         (2000 * t.count + s.count) // (2 * s.count) AS milli
  FROM tcounts t JOIN scounts s ON s.item_cd = t.item_cd AND s.status = t.status_head),
descs AS (
  SELECT item_cd, max(item_desc) AS item_desc FROM (
    SELECT item_cd, item_desc, month, max(month) OVER (PARTITION BY item_cd) AS last_month
    FROM win WHERE item_desc IS NOT NULL)
  WHERE month = last_month GROUP BY item_cd),
latest AS (
  SELECT o.item_cd, d.item_desc, o.month, o.quantity, o.state_index, o.status, o.upper,
         o.width, o.top_state
  FROM ordered o LEFT JOIN descs d USING (item_cd)
  WHERE o.next_month IS NULL),
snapshot AS (
  SELECT item_cd, current_stock, updated_at FROM (
    SELECT item_cd, current_stock, updated_at,
           row_number() OVER (PARTITION BY item_cd ORDER BY updated_at DESC NULLS LAST,
                              current_stock DESC) AS rn
    FROM {stock} WHERE current_stock IS NOT NULL)
  WHERE rn = 1),
position AS (
  SELECT l.*, s.current_stock IS NULL AS stock_missing,
         coalesce(s.current_stock, 0.0) AS inventory,
         CASE WHEN s.current_stock IS NOT NULL THEN
           CAST(least(greatest(floor(s.current_stock / l.width), 0), l.top_state) AS BIGINT) END AS stock_index,
         s.current_stock AS stock
  FROM latest l LEFT JOIN snapshot s USING (item_cd)),
position2 AS (
  SELECT *,
         CASE WHEN NOT stock_missing THEN repeat('Z', CAST(stock_index // 26 AS INTEGER))
              || chr(CAST(65 + stock_index % 26 AS INTEGER)) END AS inventoryStatusY,
         CASE WHEN stock_missing THEN 0.0 ELSE CAST((stock_index + 1) * width AS DOUBLE) END AS inventoryUpper,
         CASE WHEN stock_missing THEN false
              ELSE stock < 0 OR stock >= (top_state + 1) * width END AS out_of_range
  FROM position),
compat AS (
  SELECT p.item_cd, (SELECT sum(m.milli) FROM matrix m
                     WHERE m.item_cd = p.item_cd AND m.xAxis = p.status
                       AND (p.stock_missing OR m.yAxis <= p.inventoryStatusY)) AS milli
  FROM position2 p),
corrected AS (
  SELECT p.item_cd,
         CASE WHEN p.stock_missing THEN 0 ELSE
           (2000 * (coalesce(sum(CASE WHEN t.to_index <= p.stock_index THEN 1 ELSE 0 END), 0) + p.stock_index + 1)
            + (count(t.to_index) + p.top_state + 1))
           // (2 * (count(t.to_index) + p.top_state + 1)) END AS milli
  FROM position2 p LEFT JOIN trans t ON t.item_cd = p.item_cd AND t.from_index = p.state_index
  GROUP BY p.item_cd, p.stock_missing, p.stock_index, p.top_state),
moved AS (
  SELECT DISTINCT item_cd FROM valid WHERE month BETWEEN DATE '{dormant_lo}' AND DATE '{t}'),
"""


def _percent(milli: str) -> str:
    hundredths = f"CAST(round(CAST({milli} AS DECIMAL(18,3)) / 1000 * 100, 2) AS DECIMAL(18,2))"
    return (f"CASE WHEN {milli} IS NULL THEN '9999%' ELSE "
            f"regexp_replace(CAST({hundredths} AS VARCHAR), '(\\.[0-9])0$', '\\1') || '%' END")


def report_select(coverage_cte: str, as_of: str = "2024-06-30", demand: float = 100.0) -> str:
    """Final ``SELECT`` of the report over ``position2`` and a coverage CTE."""
    return f"""
SELECT p.item_cd, p.item_desc, '{as_of}' AS insert_date, CAST(p.inventory AS DOUBLE) AS inventory,
       CAST(g.peak AS DOUBLE) AS maxQuantity, CAST({demand} AS DOUBLE) AS demand,
       CAST(p.quantity AS DOUBLE) AS currentQuantity, p.status AS currentStatusX,
       CAST(p.upper AS DOUBLE) AS currentUpper, p.inventoryStatusY, p.inventoryUpper,
       {_percent('c.milli')} AS probability, CAST(c.milli AS DOUBLE) / 1000 AS coverage,
       p.stock_missing, p.out_of_range
FROM position2 p JOIN grid2 g USING (item_cd) JOIN {coverage_cte} c USING (item_cd)
"""


_CHAIN = chain()

HISTORY_SCAN = _CHAIN + "done AS (SELECT 1)\nSELECT id, item_cd, item_desc, month, quantity FROM hs"

MONTH_NORMALIZE = _CHAIN + """done AS (SELECT 1)
SELECT id, max(insert_datetime) AS insert_datetime, strftime(max(month), '%Y/%m') AS month
FROM parsed GROUP BY id"""

MOVEMENT_VALIDATION = _CHAIN + """done AS (SELECT 1)
SELECT id, max(item_cd) AS item_cd, max(reason) IS NULL AS valid, max(reason) AS reason FROM (
  SELECT id, item_cd, CASE WHEN month IS NULL THEN 'bad_datetime'
                           WHEN quantity IS NULL THEN 'null_quantity' END AS reason
  FROM parsed)
GROUP BY id"""

MONTHLY_DEMAND = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, month, quantity FROM demand"

MONTH_SPINE = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, month, CAST(datediff('month', month, DATE '2024-06-01') AS INTEGER) AS months_back
FROM spine"""

MONTH_GAP_FILL = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, month, quantity FROM series"

PEAK_DEMAND = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, peak FROM peaks"

STATE_GRID = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, width, CAST(top_state AS BIGINT) AS top_state, CAST(top_state + 1 AS BIGINT) AS states
FROM grid2"""

DEMAND_STATES = _CHAIN + """done AS (SELECT 1)
SELECT o.item_cd, d.item_desc, strftime(o.month, '%Y/%m') AS insert_month, o.quantity,
       o.state_index, o.status, CAST(o.upper AS BIGINT) AS upper
FROM ordered o LEFT JOIN descs d USING (item_cd)"""

STATE_SPACE = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, state_index, status, list_label FROM space_labels"

STATE_PAIR_GRID = _CHAIN + """done AS (SELECT 1)
SELECT a.item_cd, a.state_index AS from_index, b.state_index AS to_index
FROM space a JOIN space b USING (item_cd)"""

STATE_TRANSITIONS = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, month, from_index, from_status, to_index, to_status FROM trans"""

ORIGIN_STATES = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, month, from_index AS state_index, from_status AS status FROM trans"""

STATE_COUNTS = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, status, count FROM scounts"

TRANSITION_COUNTS = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, status_head, status_tail, count FROM tcounts"

TRANSITION_MATRIX = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, xAxis, yAxis, CAST(milli AS DOUBLE) / 1000 AS probability FROM matrix"""

TRANSITION_MATRIX_CORRECTED = _CHAIN + """pair_n AS (
  SELECT item_cd, from_index, to_index, count(*) AS n FROM trans GROUP BY ALL),
row_n AS (SELECT item_cd, from_index, count(*) AS n FROM trans GROUP BY ALL)
SELECT a.item_cd, a.state_index AS from_index, b.state_index AS to_index,
       a.status AS from_status, b.status AS to_status,
       CAST(coalesce(pn.n, 0) + 1 AS DOUBLE) / (coalesce(rn.n, 0) + a.top_state + 1) AS probability
FROM space_labels a JOIN space_labels b USING (item_cd)
LEFT JOIN pair_n pn ON pn.item_cd = a.item_cd AND pn.from_index = a.state_index AND pn.to_index = b.state_index
LEFT JOIN row_n rn ON rn.item_cd = a.item_cd AND rn.from_index = a.state_index"""

LATEST_STATE = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, item_desc, month, quantity, state_index, status, CAST(upper AS BIGINT) AS upper FROM latest"""

STOCK_SNAPSHOT = _CHAIN + "done AS (SELECT 1)\nSELECT item_cd, current_stock, updated_at FROM snapshot"

STOCK_POSITION = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, inventory, stock_missing, stock_index, inventoryStatusY, inventoryUpper, out_of_range
FROM position2"""

STOCK_COVERAGE = _CHAIN + f"""done AS (SELECT 1)
SELECT item_cd, CAST(milli AS DOUBLE) / 1000 AS coverage, {_percent('milli')} AS probability FROM compat"""

STOCK_COVERAGE_CORRECTED = _CHAIN + f"""done AS (SELECT 1)
SELECT item_cd, CAST(milli AS DOUBLE) / 1000 AS coverage, {_percent('milli')} AS probability FROM corrected"""

COVERAGE_FORMAT = STOCK_COVERAGE

SAFETY_STOCK_REPORT = _CHAIN + "done AS (SELECT 1)\n" + report_select("compat")

SAFETY_STOCK_REPORT_CORRECTED = _CHAIN + "done AS (SELECT 1)\n" + report_select("corrected")

LOWEST_COVERAGE_ITEMS = _CHAIN + "report AS (" + report_select("corrected") + """)
SELECT CAST(row_number() OVER (ORDER BY coverage, item_cd) AS INTEGER) AS rank, item_cd, item_desc,
       coverage, probability, inventory, currentQuantity
FROM report WHERE NOT stock_missing ORDER BY coverage, item_cd LIMIT 100"""

DORMANT_STOCK = _CHAIN + """done AS (SELECT 1)
SELECT item_cd, current_stock FROM snapshot
WHERE current_stock > 0 AND item_cd NOT IN (SELECT item_cd FROM moved)"""

CALENDAR_COLUMNS = """
SELECT event_id, CAST(ts AS TIMESTAMP) AS ts, CAST(ts AS DATE) AS event_date,
       strftime(ts, '%Y-%m-%d') AS date_text, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_key,
       strftime(ts, '%Y/%m/%d %H:%M:%S') AS time_text, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS epoch_millis,
       date_trunc('day', ts) AS day_start, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, CAST(second(ts) AS INTEGER) AS second,
       CAST(CAST(ts AS DATE) - INTERVAL 1 DAY AS DATE) AS date_back
FROM events"""

_BACKUP_COLUMNS = ("item_cd, item_desc, insert_date, inventory, maxQuantity, demand, currentQuantity, "
                   "currentStatusX, currentUpper, inventoryStatusY, inventoryUpper, probability")

# The backup after the upsert: this run's report rows, plus the stored rows
# whose item and run date no report row has.
UPSERT_SINK = _CHAIN + "report AS (" + report_select("compat") + f""")
SELECT {_BACKUP_COLUMNS} FROM report
UNION ALL
SELECT {_BACKUP_COLUMNS} FROM safety_stock_backup b
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.item_cd = b.item_cd AND r.insert_date = b.insert_date)"""

# The published serving table holds exactly the compatible report.
REPORT_PUBLISH = SAFETY_STOCK_REPORT

# The stored model tables equal the one-plan matrix and counts.
MARKOV_MODEL_BUILD = TRANSITION_MATRIX
MODEL_TABLE_SCAN = TRANSITION_COUNTS

MOVEMENT_QUARANTINE_COUNTS = f"""
SELECT reason, count(*) AS movements FROM ({MOVEMENT_VALIDATION}) WHERE NOT valid GROUP BY reason"""

# Looks at every state of every item, where the job picks the state directly.
REPLENISHMENT_PLAN = _CHAIN + """covers AS (
  SELECT p.item_cd, s.state_index AS s,
         count(t.to_index) FILTER (t.to_index <= s.state_index) + s.state_index + 1 AS covered,
         count(t.to_index) + p.top_state + 1 AS total
  FROM position2 p JOIN space s USING (item_cd)
  LEFT JOIN trans t ON t.item_cd = p.item_cd AND t.from_index = p.state_index
  GROUP BY p.item_cd, s.state_index, p.top_state),
needed AS (SELECT item_cd, min(s) AS needed_index FROM covers WHERE covered * 20 >= total * 19 GROUP BY item_cd)
SELECT item_cd, item_desc, CAST(inventory AS DOUBLE) AS inventory, needed_index,
       (needed_index + 1) * width AS needed_stock,
       greatest((needed_index + 1) * width - CAST(inventory AS DOUBLE), 0) AS shortfall
FROM position2 JOIN needed USING (item_cd)"""

# Adds up the cells of the whole matrix over all paths of three months.
LEAD_TIME_COVERAGE = _CHAIN + f"""matrix_c AS ({TRANSITION_MATRIX_CORRECTED.removeprefix(_CHAIN).replace(
    "pair_n AS", "WITH pair_n AS", 1)}),
upto AS (
  SELECT item_cd, from_index, to_index,
         sum(probability) OVER (PARTITION BY item_cd, from_index ORDER BY to_index) AS share
  FROM matrix_c),
budgets AS (
  SELECT *, CAST(greatest(floor(inventory / width), 0) AS BIGINT) AS s FROM position2),
chance AS (
  SELECT b.item_cd, sum(m1.probability * m2.probability * u.share) AS coverage
  FROM budgets b
  JOIN matrix_c m1 ON m1.item_cd = b.item_cd AND m1.from_index = b.state_index AND m1.to_index <= b.s
  JOIN matrix_c m2 ON m2.item_cd = b.item_cd AND m2.from_index = m1.to_index AND m1.to_index + m2.to_index <= b.s
  JOIN upto u ON u.item_cd = b.item_cd AND u.from_index = m2.to_index
             AND u.to_index = least(b.s - m1.to_index - m2.to_index, b.top_state)
  GROUP BY b.item_cd)
SELECT item_cd, CAST(inventory AS DOUBLE) AS inventory, stock_missing,
       CASE WHEN stock_missing THEN 0.0 ELSE coalesce(coverage, 0) END AS coverage
FROM budgets LEFT JOIN chance USING (item_cd)"""


def _past(back: int) -> str:
    """The chain as it stood ``back`` months before June 2024, with what followed."""
    last = _dt.date.fromisoformat(_month_start(_dt.date(2024, 6, 30), back - 1)) - _dt.timedelta(days=1)
    return f"""({chain(as_of=last.isoformat())}
  later AS (
    SELECT item_cd, CAST(sum(CAST(quantity AS DECIMAL(38,6))) AS DOUBLE) AS quantity
    FROM (SELECT DISTINCT id, item_cd, quantity FROM valid WHERE month = DATE '{last}' + 1) GROUP BY item_cd),
  judged AS (
    SELECT l.item_cd, DATE '{last.replace(day=1)}' AS origin_month, l.state_index, l.width, l.top_state,
           coalesce(a.quantity, 0) AS actual_quantity,
           CAST(least(greatest(floor(coalesce(a.quantity, 0) / l.width), 0), l.top_state) AS BIGINT) AS actual_index
    FROM latest l LEFT JOIN later a USING (item_cd))
  SELECT j.*, s.state_index AS s,
         (SELECT count(*) FROM trans t WHERE t.item_cd = j.item_cd AND t.from_index = j.state_index
                                         AND t.to_index = s.state_index) AS next_n,
         (SELECT count(*) FROM states m WHERE m.item_cd = j.item_cd AND m.state_index = s.state_index) AS month_n
  FROM judged j JOIN space s USING (item_cd))"""


# Twelve separate runs of the model, each with the forecast of every state.
_FORECASTS = "WITH past AS (" + "\nUNION ALL\n".join(f"SELECT * FROM {_past(back)}" for back in range(1, 13)) + """),
shares AS (
  SELECT *, (next_n + 1) / (sum(next_n) OVER item + top_state + 1) AS chain_share,
         (month_n + 1) / (sum(month_n) OVER item + top_state + 1) AS frequency_share
  FROM past WINDOW item AS (PARTITION BY item_cd, origin_month))
"""

FORECAST_BACKTEST = _FORECASTS + """
SELECT item_cd, origin_month, state_index, actual_quantity, actual_index,
       actual_quantity >= (top_state + 1) * width AS beyond_grid, chain_share AS probability
FROM shares WHERE s = actual_index"""

FORECAST_SKILL = _FORECASTS + """, sums AS (
  SELECT *, sum(chain_share) OVER upto AS chain_sum, sum(frequency_share) OVER upto AS frequency_sum,
         CASE WHEN actual_index <= s THEN 1 ELSE 0 END AS held
  FROM shares WINDOW upto AS (PARTITION BY item_cd, origin_month ORDER BY s)),
errors AS (
  SELECT item_cd, origin_month, max(width) * sum((chain_sum - held) ** 2) AS chain,
         max(width) * sum((frequency_sum - held) ** 2) AS frequency
  FROM sums GROUP BY item_cd, origin_month)
SELECT item_cd, count(*) AS months, avg(chain) AS chain_error, avg(frequency) AS frequency_error
FROM errors GROUP BY item_cd"""

# Compares every pair of months across every cut.
DEMAND_CHANGE_POINTS = _CHAIN + """numbered AS (
  SELECT *, row_number() OVER (PARTITION BY item_cd ORDER BY month) AS i, count(*) OVER (PARTITION BY item_cd) AS m
  FROM series),
cuts AS (
  SELECT c.item_cd, c.i AS k, c.m, CAST(sum(sign(b.quantity - a.quantity)) AS BIGINT) AS u
  FROM numbered c JOIN numbered a ON a.item_cd = c.item_cd AND a.i <= c.i
                  JOIN numbered b ON b.item_cd = c.item_cd AND b.i > c.i
  GROUP BY c.item_cd, c.i, c.m),
best AS (
  SELECT item_cd, max(m) AS m, arg_max(k, abs(u) * 1000 - k) AS k, arg_max(u, abs(u) * 1000 - k) AS u
  FROM cuts GROUP BY item_cd)
SELECT b.item_cd, CASE WHEN u <> 0 THEN max(n.month) FILTER (n.i = b.k + 1) END AS change_month, u AS statistic,
       least(2 * exp(-6.0 * u * u / (b.m ** 3 + b.m ** 2)), 1) AS p_value,
       CASE WHEN u <> 0 THEN avg(n.quantity) FILTER (n.i <= b.k) END AS mean_before,
       CASE WHEN u <> 0 THEN avg(n.quantity) FILTER (n.i > b.k) END AS mean_after
FROM best b JOIN numbered n USING (item_cd) GROUP BY b.item_cd, b.u, b.k, b.m"""

_RUN_DAY = "CASE WHEN regexp_full_match(insert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(insert_date AS DATE) END"
_COVERAGE = ("CASE WHEN probability <> '9999%' AND regexp_full_match(probability, '[0-9]+(\\.[0-9]+)?%') "
             "THEN CAST(replace(probability, '%', '') AS {kind}) END")

REPORT_CALIBRATION = _CHAIN + f"""judged AS (
  SELECT item_cd, inventory, {_COVERAGE.format(kind='DECIMAL(38,6)')} AS percent,
         CAST(date_trunc('month', {_RUN_DAY}) + INTERVAL 1 MONTH AS DATE) AS month
  FROM safety_stock_backup),
totals AS (
  SELECT item_cd, month, CAST(sum(CAST(quantity AS DECIMAL(38,6))) AS DOUBLE) AS quantity
  FROM (SELECT DISTINCT id, item_cd, month, quantity FROM valid) GROUP BY item_cd, month),
banded AS (
  SELECT CAST(CASE WHEN percent IS NULL THEN -1 ELSE least(floor(percent / 10) * 10, 100) END AS INTEGER) AS band,
         coalesce(j.inventory, 0) >= coalesce(t.quantity, 0) AS held
  FROM judged j LEFT JOIN totals t USING (item_cd, month)
  WHERE last_day(j.month) <= DATE '2024-06-30')
SELECT band, count(*) AS reports, count(*) FILTER (held) AS held, count(*) FILTER (held) / count(*) AS held_share
FROM banded GROUP BY band"""

COVERAGE_CHANGES = f"""
WITH runs AS (
  SELECT *, {_COVERAGE.format(kind='DOUBLE')} AS coverage, {_RUN_DAY} AS day FROM safety_stock_backup),
now AS (SELECT * FROM runs WHERE insert_date = '2024-06-30'),
before AS (SELECT * FROM runs WHERE day = (SELECT max(day) FROM runs WHERE day < DATE '2024-06-30'))
SELECT item_cd,
       CASE WHEN b.insert_date IS NULL THEN 'new' WHEN n.insert_date IS NULL THEN 'gone'
            WHEN b.coverage IS NULL OR n.coverage IS NULL THEN 'unknown'
            WHEN n.coverage < b.coverage THEN 'lower' WHEN n.coverage > b.coverage THEN 'higher' ELSE 'same' END AS change,
       b.coverage AS coverage_before, n.coverage AS coverage_now, b.inventory AS inventory_before,
       n.inventory AS inventory_now, b.currentQuantity AS currentQuantity_before, n.currentQuantity AS currentQuantity_now
FROM now n FULL JOIN before b USING (item_cd)"""
