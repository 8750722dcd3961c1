"""Reference SQL (DuckDB dialect) for the inventory listing and reconcile jobs."""

# One CSV field: a double-quoted text where '""' stands for a quote, or bare text.
CSV_FIELD = '"(?:[^"]|"")*"|[^,"]*'

LISTING = f"""
dumps AS (SELECT *, string_split(body, chr(10)) AS lines FROM resource_dumps WHERE kind <> 'resolv_conf'),
csv_raw AS (
  SELECT *, list_transform(regexp_extract_all(lines[1], '(?:^|,)({CSV_FIELD})', 1),
                           lambda c: CASE WHEN starts_with(c, '"') THEN replace(substr(c, 2, length(c) - 2), '""', '"')
                                          ELSE c END) AS header
  FROM dumps WHERE fmt = 'csv'),
csv_rec AS (
  SELECT *, list_transform(
           list_filter(list_slice(lines, 2, len(lines)), lambda l:
             l <> '' AND regexp_full_match(l, '(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*')
             AND len(regexp_extract_all(l, '(?:^|,)({CSV_FIELD})', 1)) = len(header)),
           lambda l: list_transform(regexp_extract_all(l, '(?:^|,)({CSV_FIELD})', 1),
             lambda c: CASE WHEN starts_with(c, '"') THEN replace(substr(c, 2, length(c) - 2), '""', '"')
                            ELSE c END)) AS recs
  FROM csv_raw),
tab_raw AS (
  SELECT *, list_filter(lines, lambda l: starts_with(l, '|')) AS rows FROM dumps WHERE fmt = 'table'),
tab_hdr AS (
  SELECT *, CASE WHEN len(rows) > 0 THEN list_transform(string_split(rows[1], '|'), lambda c: trim(c)) END AS hsplit
  FROM tab_raw),
tab_rec AS (
  SELECT *, list_slice(hsplit, 2, len(hsplit) - 1) AS header,
         list_transform(
           list_filter(list_slice(rows, 2, len(rows)), lambda l: ends_with(l, '|')
             AND len(string_split(l, '|')) - 2 = len(hsplit) - 2),
           lambda l: list_transform(list_slice(string_split(l, '|'), 2, len(string_split(l, '|')) - 1),
                                    lambda c: trim(c))) AS recs
  FROM tab_hdr),
tabular AS (
  SELECT dump_id, deployment, kind, collected_at, header, unnest(recs) AS cells,
         unnest(generate_series(0, len(recs) - 1)) AS record_no
  FROM (SELECT dump_id, deployment, kind, collected_at, header, recs FROM csv_rec
        UNION ALL SELECT dump_id, deployment, kind, collected_at, header, recs FROM tab_rec)
  WHERE len(recs) > 0),
tab_rows AS (
  SELECT dump_id, deployment, kind, collected_at, CAST(record_no AS INTEGER) AS record_no,
         cells[list_position(header, 'id')] AS resource_id,
         coalesce(cells[list_position(header, 'name')], cells[list_position(header, 'floating_ip_address')],
                  cells[list_position(header, 'hypervisor_hostname')]) AS name,
         cells[list_position(header, 'cpu_info')] AS cpu
  FROM tabular),
js AS (
  SELECT dump_id, deployment, kind, collected_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_transform(body, '["MAP(VARCHAR, VARCHAR)"]') END AS recs
  FROM resource_dumps WHERE fmt = 'json' AND kind <> 'resolv_conf'),
js_rows AS (
  SELECT dump_id, deployment, kind, collected_at, CAST(record_no AS INTEGER) AS record_no,
         m['id'] AS resource_id, coalesce(m['name'], m['floating_ip_address'], m['hypervisor_hostname']) AS name,
         m['cpu_info'] AS cpu
  FROM (SELECT *, unnest(recs) AS m, unnest(generate_series(0, len(recs) - 1)) AS record_no FROM js
        WHERE len(recs) > 0)),
listing AS (
  SELECT dump_id, deployment, kind, collected_at, record_no, resource_id, name,
         CASE WHEN kind = 'hypervisor' AND json_valid(cpu) THEN json_extract_string(cpu, '$.arch') END AS arch
  FROM (SELECT * FROM tab_rows UNION ALL SELECT * FROM js_rows)),
latest_dump AS (
  SELECT dump_id FROM (
    SELECT dump_id, row_number() OVER (PARTITION BY deployment, kind ORDER BY collected_at DESC, dump_id DESC) AS rn
    FROM resource_dumps WHERE kind <> 'resolv_conf') WHERE rn = 1),
seen AS (SELECT l.* FROM listing l JOIN latest_dump USING (dump_id)),
wanted AS (
  SELECT DISTINCT deployment, r.kind, r.name FROM (
    SELECT d.deployment, unnest(rc.desired_resources) AS r FROM deployments d JOIN recipes rc USING (recipe))),
missing AS (
  SELECT w.* FROM wanted w WHERE NOT EXISTS (
    SELECT 1 FROM seen s WHERE s.deployment = w.deployment AND s.kind = w.kind AND s.name = w.name)),
arches AS (SELECT DISTINCT deployment, arch AS host_arch FROM seen WHERE kind = 'hypervisor'),
rel AS (
  SELECT d.deployment, rc.image_releases FROM deployments d JOIN recipes rc USING (recipe)
  WHERE len(coalesce(rc.image_releases, [])) > 0),
planned AS (
  SELECT a.deployment, a.host_arch, unnest(r.image_releases) AS release,
         CASE a.host_arch WHEN 'x86_64' THEN 'amd64' ELSE 'arm64' END AS image_arch,
         CASE a.host_arch WHEN 'x86_64' THEN 'disk1.img' ELSE 'uefi1.img' END AS image_type,
         CASE a.host_arch WHEN 'x86_64' THEN 'raw' ELSE 'qcow2' END AS disk_format,
         CASE a.host_arch WHEN 'x86_64' THEN 'bios' ELSE 'uefi' END AS firmware
  FROM arches a JOIN rel r USING (deployment) WHERE a.host_arch IN ('x86_64', 'aarch64')),
images AS (
  SELECT deployment, host_arch, release, release || '-kvm-' || image_arch AS image_name, image_arch,
         release || '-server-cloudimg-' || image_arch || '-' || image_type AS image_file, disk_format, firmware,
         'planned' AS status
  FROM planned p WHERE NOT EXISTS (
    SELECT 1 FROM seen s WHERE s.deployment = p.deployment AND s.kind = 'image'
      AND s.name = p.release || '-kvm-' || p.image_arch)
  UNION ALL
  SELECT a.deployment, a.host_arch, NULL, NULL, NULL, NULL, NULL, NULL, 'unsupported'
  FROM arches a JOIN rel r USING (deployment)
  WHERE a.host_arch IS NULL OR a.host_arch NOT IN ('x86_64', 'aarch64')),
pools AS (
  SELECT d.deployment, coalesce(c.n, 0) AS pool, greatest(rc.pool_target - coalesce(c.n, 0), 0) AS deficit
  FROM deployments d JOIN recipes rc USING (recipe)
  LEFT JOIN (SELECT deployment, count(*) AS n FROM seen WHERE kind = 'floatingip' GROUP BY deployment) c
    USING (deployment)
  WHERE rc.pool_target IS NOT NULL)
"""

RESOURCE_LISTING_ROWS_SQL = f"WITH {LISTING} SELECT * FROM listing"
FIRST_NAMESERVER_SQL = """
SELECT dump_id, deployment, regexp_replace(source, '^machine/', '') AS machine,
       regexp_extract(first, '^nameserver[ \\t]+([^ \\t]*)', 1) AS nameserver
FROM (SELECT *, list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '^nameserver[ \\t]'))[1] AS first
      FROM resource_dumps WHERE kind = 'resolv_conf')
WHERE first IS NOT NULL
"""
MISSING_RESOURCES_SQL = f"WITH {LISTING} SELECT * FROM missing"
PLAN_IMAGES_SQL = f"WITH {LISTING} SELECT * FROM images"
POOL_DEFICIT_SQL = f"WITH {LISTING} SELECT * FROM pools"
RESOURCE_RECONCILE_PLAN_SQL = f"""
WITH {LISTING}
SELECT deployment, kind, name, 1 AS count FROM missing
UNION ALL SELECT deployment, 'image', image_name, 1 FROM images WHERE status = 'planned'
UNION ALL SELECT deployment, 'floatingip', '', deficit FROM pools WHERE deficit > 0
"""
