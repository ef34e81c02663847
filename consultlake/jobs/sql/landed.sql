-- Shared prefix: landed bodies de-duplicated, validated, parsed to records, dates read leniently. Queries that start with "-- uses: landed" continue this WITH list.
WITH
fb AS (SELECT DISTINCT ON (body_id) * FROM feed_bodies ORDER BY body_id),
pb AS (SELECT DISTINCT ON (body_id) * FROM project_pages ORDER BY body_id),
hp AS (SELECT DISTINCT ON (page_id) * FROM homepages ORDER BY page_id),
fchk AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) <> 'ARRAY' THEN 'shape'
    WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) <> 'OBJECT')), false)
      THEN 'shape'
  END AS problem
  FROM fb),
pchk AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'shape'
  END AS problem
  FROM pb),
felem AS (
  SELECT body_id, run_id, portal_id, fetched_at,
         unnest(json_extract(body, '$[*]')) AS e,
         unnest(range(json_array_length(body)::BIGINT)) AS position
  FROM fchk WHERE problem IS NULL),
flat AS (
  SELECT body_id, position::INTEGER AS position, run_id, portal_id,
         json_extract_string(e, '$.id') AS id,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.overview') AS overview,
         json_extract_string(e, '$.status') AS status,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.department') AS department,
         json_extract_string(e, '$.startdate') AS startdate,
         json_extract_string(e, '$.enddate') AS enddate,
         fetched_at
  FROM felem),
pelem AS (
  SELECT body_id, run_id, portal_id, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS p,
         unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position
  FROM pchk WHERE problem IS NULL),
proj AS (
  SELECT body_id, position::INTEGER AS position, run_id, pelem.portal_id AS portal_id,
         json_extract_string(p, '$.id') AS id,
         json_extract_string(p, '$.attributes.name') AS name,
         json_extract_string(p, '$.attributes.description') AS description,
         json_extract_string(p, '$.attributes.state') AS state,
         json_extract_string(p, '$.links.self') AS url,
         json_extract_string(p, '$.attributes."published-at"') AS published_at,
         CASE WHEN json_type(p, '$.attributes."project-tag-list"') = 'ARRAY'
              THEN json_extract_string(p, '$.attributes."project-tag-list"[*]') END AS tag_list,
         json_extract_string(p, '$.attributes."parent-id"') AS parent_id,
         po.portal AS portal,
         fetched_at
  FROM pelem LEFT JOIN portals po ON po.portal_id = pelem.portal_id),
raw_dates AS (
  SELECT startdate AS raw FROM flat UNION SELECT enddate FROM flat UNION SELECT published_at FROM proj),
dates AS (
  SELECT raw, TRY_CAST(CASE WHEN regexp_matches(raw, '^\s*[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(T|\s|$)') THEN
      regexp_extract(raw, '^\s*([0-9]{4})', 1) || '-' ||
      lpad(regexp_extract(raw, '^\s*[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0') || '-' ||
      lpad(regexp_extract(raw, '^\s*[0-9]{4}[-/][0-9]{1,2}[-/]([0-9]{1,2})', 1), 2, '0') END AS DATE) AS d
  FROM raw_dates WHERE raw IS NOT NULL),
latest AS (
  SELECT run_id FROM run_manifests WHERE outcome = 'complete'
  ORDER BY started_at DESC, run_id DESC LIMIT 1),
completed AS (
  SELECT run_id, min(started_at) AS started_at FROM run_manifests
  GROUP BY run_id HAVING bool_or(outcome = 'complete'))
