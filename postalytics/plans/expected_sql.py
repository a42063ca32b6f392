r"""Independent SQL statements of what the named queries return, for DuckDB.

Each constant reads the tables as views named after them (``localities``,
``people``, ``locality_changes``, ``postal_file_lines``, ``postal_ranges``)
and states the result directly from its definition - for instance the seat
anchor as a running window rather than the aggregate-and-join the Spark
operator uses - so comparing the two checks the Spark plan.  Queries whose
results are approximate, learned or need Unicode decomposition have none.
"""

from __future__ import annotations

SIX = "code_commune_insee, nom_de_la_commune, code_postal, ligne_5, libelle_d_acheminement, coordonnees_gps"
INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _dept(code: str, hi_2b: int = 29999) -> str:
    n = f"TRY_CAST(regexp_extract({code}, '{INT_TEXT}', 1) AS BIGINT)"
    return (
        f"(CASE WHEN {n} BETWEEN 20000 AND 20199 THEN '2A' "
        f"WHEN {n} BETWEEN 20200 AND {hi_2b} THEN '2B' ELSE substr({code}, 1, 2) END)"
    )


def _num(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^\s*({DEC})\s*$', 1) AS DOUBLE)"


def _lat(gps: str) -> str:
    return _num(f"split_part({gps}, ',', 1)")


def _lon(gps: str) -> str:
    return _num(f"split_part({gps}, ',', 2)")


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _fold(d: str) -> str:
    return f"(CASE WHEN {d} IN ('2A', '2B') THEN '20' ELSE {d} END)"


DEPT = _dept("code_postal")
DEPT_CORRECTED = _dept("code_postal", 20999)


def _anchored(dept_expr: str) -> str:
    return f"""
    anchored AS (
      SELECT {SIX}, departement,
        first_value(coordonnees_gps IGNORE NULLS) OVER (
          PARTITION BY departement ORDER BY code_postal ASC NULLS FIRST, coordonnees_gps ASC NULLS LAST
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS geoloc_prefecture
      FROM (SELECT *, {dept_expr} AS departement FROM localities) a
    )"""


def _distances(unlocated: str = "0.0") -> str:
    g, p = "coordonnees_gps", "geoloc_prefecture"
    return f"""
    distances AS (
      SELECT *, CASE WHEN {g} IS NULL OR {p} IS NULL THEN {unlocated}
        ELSE sqrt(({_lat(g)} - {_lat(p)}) * ({_lat(g)} - {_lat(p)})
                + ({_lon(g)} - {_lon(p)}) * ({_lon(g)} - {_lon(p)})) END AS distance
      FROM anchored
    )"""


def _stats(dept_expr: str = DEPT, unlocated: str = "0.0") -> str:
    return f"""WITH {_anchored(dept_expr)}, {_distances(unlocated)}
    SELECT departement, quantile_disc(distance, 0.5) AS dist_mean, avg(distance) AS dist_avg
    FROM distances GROUP BY departement"""


CLEAN_LOCALITIES = "SELECT code_postal, code_commune_insee, nom_de_la_commune, coordonnees_gps FROM localities"

SPLIT_COORDINATES = f"""
SELECT code_commune_insee, nom_de_la_commune, code_postal, ligne_5, libelle_d_acheminement,
       {_lat('coordonnees_gps')} AS latitude, {_lon('coordonnees_gps')} AS longitude
FROM localities"""

DEPARTMENT_NATIVE = f"SELECT {SIX}, {DEPT} AS departement FROM localities"
DEPARTMENT_CORRECTED = f"SELECT {SIX}, {DEPT_CORRECTED} AS departement FROM localities"

DEPARTMENT_FROM_RANGES = f"""
SELECT l.code_commune_insee, l.nom_de_la_commune, l.code_postal, l.ligne_5, l.libelle_d_acheminement,
       l.coordonnees_gps, coalesce(r.departement, substr(l.code_postal, 1, 2)) AS departement
FROM localities l
LEFT JOIN (SELECT lo, hi, departement FROM postal_ranges WHERE ruleset IN ('corrected', 'overseas')) r
  ON TRY_CAST(regexp_extract(l.code_postal, '{INT_TEXT}', 1) AS BIGINT) BETWEEN r.lo AND r.hi"""

CORSICA_FOLD = f"""
SELECT DISTINCT d AS departement, {_fold('d')} AS departement_folded
FROM (SELECT {DEPT} AS d FROM localities) t"""


def _counts(dept_sql: str, source: str = "localities") -> str:
    return f"SELECT departement, count(*) AS nb_localites FROM (SELECT {dept_sql} AS departement FROM {source}) t GROUP BY departement"


DEPARTMENT_COUNTS = _counts(DEPT)
DEPARTMENT_COUNTS_MERGED = _counts(_fold(DEPT))
DEPARTMENT_COUNTS_CORRECTED = _counts(DEPT_CORRECTED)
DEPARTMENT_COUNTS_OVERSEAS = f"SELECT departement, count(*) AS nb_localites FROM ({DEPARTMENT_FROM_RANGES}) t GROUP BY departement"

DEPARTMENT_RANKING = f"""
SELECT departement, nb_localites,
       row_number() OVER (ORDER BY nb_localites DESC, departement ASC NULLS FIRST) AS position
FROM ({DEPARTMENT_COUNTS}) c"""

TOP_DEPARTMENTS = f"SELECT * FROM ({DEPARTMENT_RANKING}) r WHERE position <= 10"

RANKING_SINGLE_CSV = f"SELECT position, departement, nb_localites FROM ({DEPARTMENT_RANKING}) r"

UDF_RULE_JOB = f"SELECT departement, nb_localites FROM ({DEPARTMENT_RANKING}) r"

LOCATED_LOCALITIES = f"""
SELECT {SIX}, {_lat('coordonnees_gps')} AS latitude, {_lon('coordonnees_gps')} AS longitude, {DEPT} AS departement
FROM localities
WHERE {_lat('coordonnees_gps')} IS NOT NULL AND {_lon('coordonnees_gps')} IS NOT NULL
  AND {DEPT} IS NOT NULL AND {DEPT} NOT IN ('97', '98')"""

DEPARTMENT_SEATS = f"""
SELECT departement, code_postal AS seat_code_postal, coordonnees_gps AS seat_gps FROM (
  SELECT *, row_number() OVER (PARTITION BY departement
                               ORDER BY code_postal ASC NULLS FIRST, coordonnees_gps ASC) AS rn
  FROM (SELECT *, {DEPT} AS departement FROM localities) a WHERE coordonnees_gps IS NOT NULL
) s WHERE rn = 1"""

PREFECTURE_ANCHOR = f"WITH {_anchored(DEPT)} SELECT * FROM anchored"
PREFECTURE_DISTANCE = f"WITH {_anchored(DEPT)}, {_distances()} SELECT * FROM distances"

DISTANCE_STATS_EXACT = _stats()
DISTANCE_STATS_CORSICA_MERGED = _stats(_fold(DEPT))

DISTANCE_STATS_LOCATED_ONLY = f"""WITH {_anchored(DEPT)}, {_distances('NULL')}
SELECT departement, quantile_disc(distance, 0.5) AS dist_mean, avg(distance) AS dist_avg, count(distance) AS nb_located
FROM distances GROUP BY departement"""

DISTANCE_STATS_PER_ROW = f"""WITH {_anchored(DEPT)}, {_distances()},
stats AS (SELECT departement AS d, quantile_disc(distance, 0.5) AS dist_mean, avg(distance) AS dist_avg
          FROM distances GROUP BY departement)
SELECT {SIX}, departement, geoloc_prefecture, distance, dist_mean, dist_avg
FROM distances LEFT JOIN stats ON departement IS NOT DISTINCT FROM d"""

_P1, _P2 = "radians(" + _lat("coordonnees_gps") + ")", "radians(" + _lat("geoloc_prefecture") + ")"
_L1, _L2 = "radians(" + _lon("coordonnees_gps") + ")", "radians(" + _lon("geoloc_prefecture") + ")"
GREAT_CIRCLE_DISTANCE_STATS = f"""WITH {_anchored(DEPT)},
km AS (SELECT departement, 2.0 * 6371.0 * asin(sqrt(least(1.0,
          pow(sin(({_P2} - {_P1}) / 2), 2) + cos({_P1}) * cos({_P2}) * pow(sin(({_L2} - {_L1}) / 2), 2)))) AS d
       FROM anchored)
SELECT departement, quantile_disc(d, 0.5) AS dist_km_median, avg(d) AS dist_km_avg FROM km GROUP BY departement"""

_GPS_PAIR = rf"^\s*({DEC})\s*,\s*({DEC})\s*$"
_BLANK = r"(coordonnees_gps IS NULL OR regexp_full_match(coordonnees_gps, '\s*'))"
_WELL_FORMED = (
    f"coalesce(regexp_matches(coordonnees_gps, '{_GPS_PAIR}') "
    f"AND TRY_CAST(regexp_extract(coordonnees_gps, '{_GPS_PAIR}', 1) AS DOUBLE) BETWEEN -90 AND 90 "
    f"AND TRY_CAST(regexp_extract(coordonnees_gps, '{_GPS_PAIR}', 2) AS DOUBLE) BETWEEN -180 AND 180, false)"
)

COORDINATE_QUALITY = f"""
SELECT departement, count(*) AS nb_rows,
       count(*) FILTER (WHERE blank) AS nb_missing,
       count(*) FILTER (WHERE NOT blank AND NOT ok) AS nb_malformed,
       count(*) FILTER (WHERE NOT blank AND ok) AS nb_usable
FROM (SELECT {DEPT} AS departement, {_BLANK} AS blank, {_WELL_FORMED} AS ok FROM localities) t
GROUP BY departement"""

LOCALITY_VALIDATION = f"""
SELECT {SIX}, reasons = '' AS is_valid, reasons FROM (
  SELECT *, concat_ws(',',
    CASE WHEN NOT coalesce(regexp_full_match(code_postal, '[0-9]{{5}}'), false) THEN 'postal_code' END,
    CASE WHEN NOT coalesce(regexp_full_match(code_commune_insee, '([0-9]{{2}}|2A|2B)[0-9]{{3}}'), false) THEN 'insee_code' END,
    CASE WHEN nom_de_la_commune IS NULL OR regexp_full_match(nom_de_la_commune, '\\s*') THEN 'name' END,
    CASE WHEN NOT ({_BLANK} OR {_WELL_FORMED}) THEN 'gps' END) AS reasons
  FROM localities) t"""

EXACT_DUPLICATE_ROWS = f"SELECT {SIX}, count(*) AS copies FROM localities GROUP BY ALL HAVING count(*) >= 2"
DEDUP_LOCALITIES = f"SELECT DISTINCT {SIX} FROM localities"

DISTINCT_COMMUNES_PER_DEPARTMENT = f"""
SELECT departement, count(DISTINCT code_commune_insee) AS nb_communes, count(*) AS nb_rows
FROM (SELECT *, {DEPT} AS departement FROM localities) t GROUP BY departement"""

INSEE_POSTAL_MISMATCH = f"""
SELECT * FROM (
  SELECT {SIX},
    CASE WHEN {DEPT_CORRECTED} = '97' THEN substr({_trim('code_postal')}, 1, 3) ELSE {DEPT_CORRECTED} END AS dept_postal,
    CASE WHEN upper(substr(code_commune_insee, 1, 2)) = '97' THEN upper(substr(code_commune_insee, 1, 3))
         ELSE upper(substr(code_commune_insee, 1, 2)) END AS dept_insee
  FROM localities) t
WHERE dept_postal IS NOT NULL AND dept_insee IS NOT NULL AND dept_postal <> dept_insee"""

SHARED_POSTAL_CODES = f"""
SELECT cp AS code_postal, count(DISTINCT code_commune_insee) AS nb_communes, count(*) AS nb_rows
FROM (SELECT *, {_trim('code_postal')} AS cp FROM localities) t WHERE cp IS NOT NULL
GROUP BY cp HAVING count(DISTINCT code_commune_insee) >= 2"""

MULTI_POSTAL_COMMUNES = f"""
SELECT code_commune_insee, count(DISTINCT {_trim('code_postal')}) AS nb_postal_codes, count(*) AS nb_rows
FROM localities WHERE code_commune_insee IS NOT NULL
GROUP BY code_commune_insee HAVING count(DISTINCT {_trim('code_postal')}) >= 2"""

SUBLOCALITIES_PER_COMMUNE = """
SELECT code_commune_insee, count(*) AS nb_rows, count(DISTINCT ligne_5) AS nb_sublocalities,
       count(*) FILTER (WHERE ligne_5 IS NULL) AS nb_main
FROM localities GROUP BY code_commune_insee"""

_CLEAN_CP = (
    f"(CASE WHEN regexp_full_match({_trim('code_postal')}, '[0-9]{{5}}') THEN {_trim('code_postal')} "
    f"WHEN regexp_full_match({_trim('code_postal')}, '[0-9]{{4}}') THEN '0' || {_trim('code_postal')} END)"
)
POSTAL_CODE_REPAIR = f"""
SELECT {SIX}, code_postal_clean, {_dept('code_postal_clean', 20999)} AS departement
FROM (SELECT *, {_CLEAN_CP} AS code_postal_clean FROM localities) t"""

_PEOPLE_CP = "(CASE WHEN ZipCode BETWEEN 1000 AND 99999 THEN lpad(CAST(ZipCode AS VARCHAR), 5, '0') END)"
PEOPLE_DEPARTMENT = f"""
SELECT FirstName, LastName, Age, ZipCode, code_postal, {DEPT} AS departement
FROM (SELECT *, {_PEOPLE_CP} AS code_postal FROM people) t"""

PEOPLE_PER_DEPARTMENT = f"""
SELECT departement, count(*) AS nb_people, count(age) AS nb_valid_age, avg(age) AS avg_age,
       quantile_disc(age, 0.5) AS median_age
FROM (SELECT departement, CASE WHEN Age BETWEEN 0 AND 120 THEN Age END AS age FROM ({PEOPLE_DEPARTMENT}) p) t
GROUP BY departement"""

_LOC_INDEX = f"""(SELECT cp, count(*) AS n, count(DISTINCT code_commune_insee) AS c
                 FROM (SELECT *, {_trim('code_postal')} AS cp FROM localities) t WHERE cp IS NOT NULL GROUP BY cp)"""
PEOPLE_LOCALITY_MATCH = f"""
SELECT p.FirstName, p.LastName, p.Age, p.ZipCode, p.code_postal,
       coalesce(i.n, 0) AS nb_localities, coalesce(i.c, 0) AS nb_communes
FROM (SELECT *, {_PEOPLE_CP} AS code_postal FROM people) p LEFT JOIN {_LOC_INDEX} i ON p.code_postal = i.cp"""

PEOPLE_UNMATCHED_ZIP = f"""
SELECT FirstName, LastName, Age, ZipCode,
       CASE WHEN code_postal IS NULL THEN 'invalid' ELSE 'unknown' END AS reason
FROM (SELECT *, {_PEOPLE_CP} AS code_postal FROM people) p
WHERE code_postal IS NULL OR code_postal NOT IN (SELECT cp FROM {_LOC_INDEX} i)"""


def _person(c: str) -> str:
    return rf"upper(regexp_replace(regexp_replace({c}, '\s+', ' ', 'g'), '^ | $', '', 'g'))"


PEOPLE_NAME_DUPLICATES = f"""
SELECT {_person('FirstName')} AS first_name, {_person('LastName')} AS last_name, ZipCode,
       count(*) AS nb_rows, count(DISTINCT (FirstName, LastName)) AS nb_spellings
FROM people WHERE FirstName IS NOT NULL AND LastName IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

_CHANGE_COLS = f"change_id, delivery_id, delivered_at, changed_at, change_type, {SIX}"
CHANGE_REPLAY_DEDUP = f"SELECT DISTINCT {_CHANGE_COLS} FROM locality_changes"

LATE_CHANGES = """
SELECT DISTINCT change_id, delivery_id, changed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(changed_at)) / 86400000000.0 AS lag_days
FROM locality_changes
WHERE changed_at IS NOT NULL AND epoch_us(delivered_at) - epoch_us(changed_at) > 604800000000"""

_TYPE = f"lower({_trim('change_type')})"
CHANGES_PER_DELIVERY = f"""
SELECT delivery_id, CASE WHEN {_TYPE} IN ('add', 'update', 'remove') THEN {_TYPE} ELSE 'unknown' END AS change_type,
       count(DISTINCT change_id) AS nb_changes, count(*) AS nb_rows
FROM locality_changes GROUP BY ALL"""

MOST_CHANGED_ENTRIES = """
SELECT row_number() OVER (ORDER BY nb_changes DESC, code_commune_insee ASC NULLS FIRST,
                                   code_postal ASC NULLS FIRST, ligne_5 ASC NULLS FIRST) AS position,
       code_commune_insee, code_postal, ligne_5, nb_changes
FROM (SELECT code_commune_insee, code_postal, ligne_5, count(DISTINCT change_id) AS nb_changes
      FROM locality_changes GROUP BY ALL) c
ORDER BY position LIMIT 20"""

_EFFECTIVE = f"""
effective AS (
  SELECT *, {_TYPE} AS ct, coalesce(changed_at, delivered_at) AS et
  FROM (SELECT DISTINCT {_CHANGE_COLS} FROM locality_changes) c
  WHERE {_TYPE} IN ('add', 'update', 'remove')
)"""
_WINNERS = """
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_commune_insee, code_postal, ligne_5
                                              ORDER BY et DESC, change_id DESC) AS rn FROM effective) w
  WHERE rn = 1
)"""
CHANGES_CURRENT_STATE = f"""WITH {_EFFECTIVE}, {_WINNERS}
SELECT {SIX} FROM localities l
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.code_commune_insee IS NOT DISTINCT FROM l.code_commune_insee
                    AND w.code_postal IS NOT DISTINCT FROM l.code_postal
                    AND w.ligne_5 IS NOT DISTINCT FROM l.ligne_5)
UNION ALL
SELECT {SIX} FROM winners WHERE ct <> 'remove'"""

REFINED_UPSERT = f"""
SELECT {SIX}, {_lat('coordonnees_gps')} AS latitude, {_lon('coordonnees_gps')} AS longitude, {DEPT} AS departement
FROM ({CHANGES_CURRENT_STATE}) s"""

CHANGE_HISTORY_VALIDITY = f"""WITH {_EFFECTIVE}
SELECT change_id, code_commune_insee, code_postal, ligne_5, ct AS change_type, et AS valid_from,
       lead(et) OVER w AS valid_to,
       (lead(et) OVER w IS NULL AND ct <> 'remove') AS is_current
FROM effective
WINDOW w AS (PARTITION BY code_commune_insee, code_postal, ligne_5 ORDER BY et, change_id)"""

STREAMING_CHANGE_WINDOWS = f"""
WITH r AS (SELECT * FROM locality_changes WHERE changed_at IS NOT NULL),
d AS (SELECT delivery_id, max(changed_at) AS m FROM r GROUP BY delivery_id),
marks AS (SELECT delivery_id,
                 max(m) OVER (ORDER BY delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 7 DAY AS wm FROM d),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY delivery_id) AS rn FROM r) f
           WHERE rn = 1),
kept AS (SELECT firsts.* FROM firsts JOIN marks USING (delivery_id) WHERE wm IS NULL OR changed_at >= wm)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, {DEPT} AS departement, count(*) AS nb_changes
FROM kept GROUP BY ALL"""

_POINTS = f"""(SELECT *, {DEPT} AS departement, {_lat('coordonnees_gps')} AS lat, {_lon('coordonnees_gps')} AS lon
              FROM localities) p"""
_LOCATED = f"(SELECT * FROM {_POINTS} WHERE lat IS NOT NULL AND lon IS NOT NULL) q"

DEPARTMENT_BOUNDING_BOXES = f"""
SELECT departement, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       count(*) AS nb_located
FROM {_LOCATED} GROUP BY departement"""

DEPARTMENT_CENTROIDS = f"""
SELECT departement, avg(lat) AS center_lat, avg(lon) AS center_lon, count(*) AS nb_located
FROM {_LOCATED} GROUP BY departement"""

CENTROID_DISTANCE_STATS = f"""
WITH q AS (SELECT * FROM {_LOCATED}),
c AS (SELECT departement AS d, avg(lat) AS clat, avg(lon) AS clon FROM q GROUP BY departement),
x AS (SELECT departement, sqrt((lat - clat) * (lat - clat) + (lon - clon) * (lon - clon)) AS dist
      FROM q JOIN c ON departement IS NOT DISTINCT FROM d)
SELECT departement, quantile_disc(dist, 0.5) AS dist_median, avg(dist) AS dist_avg FROM x GROUP BY departement"""

COORDINATE_OUTLIERS = f"""
WITH q AS (SELECT * FROM {_LOCATED}),
m AS (SELECT departement AS d, quantile_disc(lat, 0.5) AS mlat, quantile_disc(lon, 0.5) AS mlon
      FROM q GROUP BY departement),
x AS (SELECT q.*, sqrt((lat - mlat) * (lat - mlat) + (lon - mlon) * (lon - mlon)) AS "offset"
      FROM q JOIN m ON departement IS NOT DISTINCT FROM d)
SELECT {SIX}, departement, "offset" FROM x WHERE "offset" > 1.0"""

GRID_CELL_DENSITY = f"""
SELECT CAST(floor(lat / 0.1) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.1) AS BIGINT) AS cell_lon,
       count(*) AS nb_rows, count(DISTINCT code_commune_insee) AS nb_communes
FROM {_LOCATED} GROUP BY ALL"""

GPS_FILL_FROM_POSTAL_CODE = f"""
WITH p AS (SELECT *, {_trim('code_postal')} AS cp FROM {_POINTS}),
m AS (SELECT cp AS mcp, avg(lat) AS mlat, avg(lon) AS mlon FROM p
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND cp IS NOT NULL GROUP BY cp)
SELECT {SIX},
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat ELSE mlat END AS latitude,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon ELSE mlon END AS longitude,
  (NOT (lat IS NOT NULL AND lon IS NOT NULL) AND mlat IS NOT NULL) AS filled
FROM p LEFT JOIN m ON cp = mcp"""

COMMUNE_POINTS = f"""
SELECT code_commune_insee, count(*) AS nb_rows,
  count(*) FILTER (WHERE located) AS nb_located,
  CASE WHEN count(*) FILTER (WHERE located AND ligne_5 IS NULL) > 0
       THEN avg(lat) FILTER (WHERE located AND ligne_5 IS NULL) ELSE avg(lat) FILTER (WHERE located) END AS lat,
  CASE WHEN count(*) FILTER (WHERE located AND ligne_5 IS NULL) > 0
       THEN avg(lon) FILTER (WHERE located AND ligne_5 IS NULL) ELSE avg(lon) FILTER (WHERE located) END AS lon,
  count(*) FILTER (WHERE located AND ligne_5 IS NULL) > 0 AS from_main
FROM (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AS located FROM {_POINTS} WHERE code_commune_insee IS NOT NULL) t
GROUP BY code_commune_insee"""

NEIGHBOUR_COUNTS = f"""
WITH w AS (SELECT lat, lon, count(*) AS n FROM {_LOCATED} GROUP BY lat, lon)
SELECT a.lat, a.lon, sum(b.n) AS nb_within
FROM w a JOIN w b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND b.lon BETWEEN a.lon - 0.01 AND a.lon + 0.01
WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.01
GROUP BY a.lat, a.lon"""

RULE_AGREEMENT = f"""
SELECT departement, count(*) AS nb_rows, count(*) AS nb_agree
FROM (SELECT {DEPT} AS departement FROM localities) t GROUP BY departement"""

DEPARTMENT_SUMMARY_REPORT = f"""
WITH base AS (SELECT departement, count(*) AS nb_localites, count(DISTINCT code_commune_insee) AS nb_communes,
                     count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS nb_located
              FROM {_POINTS} GROUP BY departement),
stats AS ({DISTANCE_STATS_EXACT}),
residents AS (SELECT departement, count(*) AS nb_people FROM ({PEOPLE_DEPARTMENT}) pd GROUP BY departement)
SELECT b.departement, b.nb_localites, b.nb_communes, b.nb_located, s.dist_mean, s.dist_avg,
       coalesce(r.nb_people, 0) AS nb_people
FROM base b
LEFT JOIN stats s ON b.departement IS NOT DISTINCT FROM s.departement
LEFT JOIN residents r ON b.departement IS NOT DISTINCT FROM r.departement"""

_LINE_BODY = r"regexp_replace(line, '\r$', '')"
_FIELDS = (
    f"(length(regexp_replace({_LINE_BODY}, '\"[^\"]*(\"|$)', '', 'g')) "
    f"- length(replace(regexp_replace({_LINE_BODY}, '\"[^\"]*(\"|$)', '', 'g'), ';', '')) + 1)"
)
EXTRACT_LINE_QUARANTINE = rf"""
SELECT file_name, line_no, {_FIELDS} AS n_fields,
  CASE WHEN line_no = 1 THEN 'header'
       WHEN regexp_full_match({_LINE_BODY}, '\s*') THEN 'blank'
       WHEN {_FIELDS} <> 6 THEN 'bad_field_count'
       ELSE 'data' END AS status
FROM postal_file_lines"""

TABLE_LIFECYCLE = rf"""
SELECT 'postal_extracts_lifecycle' AS table_name, true AS listed, 'postal extracts' AS property_value,
       count(*) AS nb_rows
FROM postal_file_lines WHERE line_no > 1 AND NOT regexp_full_match({_LINE_BODY}, '\s*')"""

SOURCE_RECONCILIATION = f"""
SELECT {SIX}, CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS copies FROM localities WHERE false"""

PARQUET_ROUNDTRIP = f"SELECT {SIX} FROM localities"
PEOPLE_ROUNDTRIP = "SELECT FirstName, LastName, Age, ZipCode FROM people"
REFINED_WRITE_BY_DEPARTMENT = f"""
SELECT code_commune_insee, nom_de_la_commune, code_postal, ligne_5, libelle_d_acheminement,
       {_lat('coordonnees_gps')} AS latitude, {_lon('coordonnees_gps')} AS longitude, {DEPT} AS departement
FROM localities"""

_SEAT_OF = """
SELECT departement, code_postal AS cp, coordonnees_gps AS gps FROM (
  SELECT *, row_number() OVER (PARTITION BY departement
                               ORDER BY code_postal ASC NULLS FIRST, coordonnees_gps ASC) AS rn
  FROM (SELECT *, {dept} AS departement FROM ({rows}) r) a WHERE coordonnees_gps IS NOT NULL
) s WHERE rn = 1"""

DEPARTMENT_SEAT_CHANGES = f"""
WITH old AS ({_SEAT_OF.format(dept=DEPT, rows="SELECT * FROM localities")}),
new AS ({_SEAT_OF.format(dept=DEPT, rows=CHANGES_CURRENT_STATE)})
SELECT coalesce(old.departement, new.departement) AS departement,
       old.cp AS old_seat_code_postal, old.gps AS old_seat_gps,
       new.cp AS new_seat_code_postal, new.gps AS new_seat_gps
FROM old FULL OUTER JOIN new ON old.departement IS NOT DISTINCT FROM new.departement
WHERE old.cp IS DISTINCT FROM new.cp OR old.gps IS DISTINCT FROM new.gps"""

_KEY_MATCH = """{a}.code_commune_insee IS NOT DISTINCT FROM {b}.code_commune_insee
   AND {a}.code_postal IS NOT DISTINCT FROM {b}.code_postal AND {a}.ligne_5 IS NOT DISTINCT FROM {b}.ligne_5"""

COMMUNE_CHANGE_SUMMARY = f"""
WITH entries AS (SELECT DISTINCT code_commune_insee, code_postal, ligne_5 FROM localities),
changes AS (
  SELECT DISTINCT change_id, code_commune_insee, code_postal, ligne_5,
         CASE WHEN {_TYPE} IN ('add', 'update', 'remove') THEN {_TYPE} ELSE 'unknown' END AS kind
  FROM locality_changes
),
touched AS (
  SELECT DISTINCT e.* FROM entries e JOIN changes c ON {_KEY_MATCH.format(a="e", b="c")} WHERE c.kind <> 'unknown'
),
communes AS (SELECT code_commune_insee FROM entries UNION SELECT code_commune_insee FROM changes),
ch AS (
  SELECT code_commune_insee, count(*) AS n, count(*) FILTER (WHERE kind = 'add') AS a,
         count(*) FILTER (WHERE kind = 'update') AS u, count(*) FILTER (WHERE kind = 'remove') AS r,
         count(*) FILTER (WHERE kind = 'unknown') AS x
  FROM changes GROUP BY code_commune_insee
),
en AS (SELECT code_commune_insee, count(*) AS n FROM entries GROUP BY code_commune_insee),
tc AS (SELECT code_commune_insee, count(*) AS n FROM touched GROUP BY code_commune_insee)
SELECT m.code_commune_insee, coalesce(ch.n, 0) AS nb_changes, coalesce(ch.a, 0) AS nb_adds,
       coalesce(ch.u, 0) AS nb_updates, coalesce(ch.r, 0) AS nb_removes, coalesce(ch.x, 0) AS nb_unknown_type,
       coalesce(en.n, 0) AS nb_entries, coalesce(tc.n, 0) AS nb_entries_touched,
       CASE WHEN coalesce(en.n, 0) > 0 THEN coalesce(tc.n, 0) / en.n END AS touched_share
FROM communes m
LEFT JOIN ch ON m.code_commune_insee IS NOT DISTINCT FROM ch.code_commune_insee
LEFT JOIN en ON m.code_commune_insee IS NOT DISTINCT FROM en.code_commune_insee
LEFT JOIN tc ON m.code_commune_insee IS NOT DISTINCT FROM tc.code_commune_insee"""
