"""Access-audit entry points over the membership, grant, catalog and file
listing tables in ``source_dir``. The logic lives in
:mod:`strata.operators.access`."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import sanitize_identifier
from strata.operators import access
from strata.session import read_table


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def principal_group_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    (m,) = _t(spark, source_dir, "memberships")
    return access.group_closure(m)


def membership_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    (m,) = _t(spark, source_dir, "memberships")
    return access.membership_cycles(m)


def grants_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    (g,) = _t(spark, source_dir, "grant_log")
    return access.grants_in_force(g)


def effective_object_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.effective_object_access(*_t(spark, source_dir, "memberships", "grant_log", "securables"))


def view_indirect_access(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.view_indirect_access(
        *_t(spark, source_dir, "memberships", "grant_log", "securables", "view_uses")
    )


def view_dependency_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    (v,) = _t(spark, source_dir, "view_uses")
    return access.view_dependency_closure(v)


def grants_history_as_of(
    spark: SparkSession, source_dir: str, as_of: datetime = datetime(2020, 4, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Past access: the grants in force at ``as_of``."""
    return access.grants_as_of(read_table(spark, source_dir, "grant_log"), as_of)


def view_replacement_regrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants to issue again, since a view lost them when it was replaced."""
    return access.lost_by_replacement(read_table(spark, source_dir, "grant_log"))


def dangling_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.dangling_grants(
        *_t(spark, source_dir, "grant_log", "securables", "storage_locations", "memberships")
    )


def file_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.file_locations(*_t(spark, source_dir, "lake_files", "storage_locations"))


def files_outside_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.files_outside_locations(*_t(spark, source_dir, "lake_files", "storage_locations"))


def file_access_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return access.file_access_audit(*_t(spark, source_dir, "lake_files", "storage_locations", "grant_log"))


def principal_file_access(spark: SparkSession, source_dir: str, principal: str = "analysts") -> DataFrame:
    """Files ``principal`` (by default the analysts group) can read or write."""
    return access.principal_file_access(
        principal, *_t(spark, source_dir, "lake_files", "storage_locations", "grant_log", "memberships")
    )


def sanitized_members(spark: SparkSession, source_dir: str) -> DataFrame:
    (m,) = _t(spark, source_dir, "memberships")
    members = m.select("member").where("member IS NOT NULL").distinct()
    return members.select("member", sanitize_identifier("member").alias("sanitized"))


# -- reference SQL (DuckDB) over the raw tables -------------------------------

PRINCIPAL_GROUP_CLOSURE_SQL = """
WITH RECURSIVE c(member, group_name) AS (
  SELECT member, group_name FROM memberships
  UNION SELECT c.member, m.group_name FROM c JOIN memberships m ON m.member = c.group_name)
SELECT DISTINCT member, group_name FROM c
"""
_GROUP_PATHS = """
WITH RECURSIVE r(src, dst, depth) AS (
  SELECT DISTINCT member, group_name, 1 FROM memberships
  UNION SELECT r.src, m.group_name, r.depth + 1 FROM r JOIN memberships m ON m.member = r.dst
  WHERE r.depth < (SELECT count(DISTINCT group_name) + 1 FROM memberships))
"""
MEMBERSHIP_CYCLES_SQL = f"""{_GROUP_PATHS}
SELECT src AS group_name, CAST(min(depth) AS INTEGER) AS shortest_cycle FROM r WHERE src = dst GROUP BY src
"""
VIEW_DEPENDENCY_CLOSURE_SQL = """
WITH RECURSIVE r(view_id, object_id, depth) AS (
  SELECT DISTINCT view_id, object_id, 1 FROM view_uses
  UNION SELECT r.view_id, v.object_id, r.depth + 1 FROM r JOIN view_uses v ON v.view_id = r.object_id
  WHERE r.depth < (SELECT count(DISTINCT view_id) + 1 FROM view_uses))
SELECT view_id, object_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY view_id, object_id
"""
GRANTS_IN_FORCE_SQL = """
WITH g AS (
  SELECT seq, action, object_id, principal, upper(trim(privilege)) AS privilege FROM grant_log
  WHERE action IN ('GRANT', 'REVOKE') AND principal IS NOT NULL AND privilege IS NOT NULL),
last AS (SELECT principal, object_id, privilege, max(seq) AS seq FROM g GROUP BY ALL),
rep AS (SELECT object_id, max(seq) AS rseq FROM grant_log WHERE action = 'REPLACE' GROUP BY ALL)
SELECT l.principal, l.object_id, l.privilege, l.seq AS grant_seq
FROM last l JOIN g ON g.seq = l.seq AND g.principal = l.principal AND g.object_id = l.object_id
                  AND g.privilege = l.privilege
LEFT JOIN rep ON rep.object_id = l.object_id
WHERE g.action = 'GRANT' AND (rep.rseq IS NULL OR l.seq > rep.rseq)
"""
_EFFECTIVE = f"""
WITH RECURSIVE c(member, group_name) AS (
  SELECT member, group_name FROM memberships
  UNION SELECT c.member, m.group_name FROM c JOIN memberships m ON m.member = c.group_name),
gif AS ({GRANTS_IN_FORCE_SQL}),
principals AS (SELECT member AS p FROM memberships UNION SELECT group_name FROM memberships
               UNION SELECT principal FROM grant_log WHERE principal IS NOT NULL),
ident AS (SELECT p, p AS id FROM principals UNION SELECT member, group_name FROM c),
held AS (SELECT DISTINCT i.p, g.object_id, g.privilege FROM ident i JOIN gif g ON g.principal = i.id),
obj AS (SELECT o.object_id, o.parent_id AS schema_id, s.parent_id AS catalog_id, o.owner
        FROM securables o LEFT JOIN securables s ON s.object_id = o.parent_id
        WHERE o.object_type IN ('TABLE', 'VIEW', 'FUNCTION')),
ea AS (
  SELECT DISTINCT h.p AS principal, h.object_id, h.privilege FROM held h JOIN obj o ON o.object_id = h.object_id
  WHERE h.privilege IN ('SELECT', 'MODIFY', 'EXECUTE')
    AND EXISTS (SELECT 1 FROM held u WHERE u.p = h.p AND u.privilege = 'USAGE' AND u.object_id = o.schema_id)
    AND EXISTS (SELECT 1 FROM held u WHERE u.p = h.p AND u.privilege = 'USAGE' AND u.object_id = o.catalog_id)
  UNION SELECT owner, object_id, 'OWNER' FROM obj WHERE owner IS NOT NULL)
"""
EFFECTIVE_OBJECT_ACCESS_SQL = f"{_EFFECTIVE} SELECT principal, object_id, privilege FROM ea"
VIEW_INDIRECT_ACCESS_SQL = f"""{_EFFECTIVE},
rd AS (SELECT DISTINCT ea.principal, ea.object_id FROM ea JOIN securables s ON s.object_id = ea.object_id
       WHERE CASE WHEN s.object_type = 'FUNCTION' THEN ea.privilege IN ('EXECUTE', 'OWNER')
                  ELSE ea.privilege IN ('SELECT', 'OWNER') END)
SELECT DISTINCT v.principal, u.view_id, u.object_id
FROM rd v JOIN view_uses u ON u.view_id = v.object_id
JOIN securables s ON s.object_id = u.view_id AND s.owner IS NOT NULL
JOIN rd o ON o.principal = s.owner AND o.object_id = u.object_id
"""
_COVERS = """starts_with(f.path, CASE WHEN ends_with(l.url, '/') THEN left(l.url, length(l.url) - 1)
                                   ELSE l.url END || '/')"""
FILE_LOCATIONS_SQL = f"""
SELECT DISTINCT f.path, l.location_id FROM lake_files f JOIN storage_locations l ON {_COVERS}
"""
FILES_OUTSIDE_LOCATIONS_SQL = f"""
SELECT DISTINCT path, size_bytes, modified_at FROM lake_files f
WHERE NOT EXISTS (SELECT 1 FROM storage_locations l WHERE {_COVERS})
"""
FILE_ACCESS_AUDIT_SQL = f"""
WITH gif AS ({GRANTS_IN_FORCE_SQL})
SELECT DISTINCT f.path, g.principal, g.privilege
FROM lake_files f JOIN storage_locations l ON {_COVERS}
JOIN gif g ON g.object_id = l.location_id AND g.privilege IN ('READ FILES', 'WRITE FILES')
"""
PRINCIPAL_FILE_ACCESS_SQL = f"""
WITH RECURSIVE up(g) AS (
  SELECT 'analysts' UNION SELECT m.group_name FROM up JOIN memberships m ON m.member = up.g),
gif AS ({GRANTS_IN_FORCE_SQL}),
mine AS (SELECT g.object_id, g.privilege FROM gif g WHERE g.principal IN (SELECT g FROM up)
         AND g.privilege IN ('READ FILES', 'WRITE FILES'))
SELECT f.path, bool_or(m.privilege = 'READ FILES') AS can_read, bool_or(m.privilege = 'WRITE FILES') AS can_write
FROM (SELECT DISTINCT path FROM lake_files) f JOIN storage_locations l ON {_COVERS}
JOIN mine m ON m.object_id = l.location_id
GROUP BY f.path
"""
DANGLING_GRANTS_SQL = f"""
WITH gif AS ({GRANTS_IN_FORCE_SQL}),
o AS (SELECT object_id FROM securables UNION SELECT location_id FROM storage_locations),
p AS (SELECT member AS n FROM memberships UNION SELECT group_name FROM memberships
      UNION SELECT owner FROM securables WHERE owner IS NOT NULL),
x AS (SELECT g.*, g.object_id IN (SELECT object_id FROM o) AS ok_o, g.principal IN (SELECT n FROM p) AS ok_p FROM gif g)
SELECT principal, object_id, privilege, grant_seq,
       CASE WHEN NOT ok_o AND NOT ok_p THEN 'both' WHEN NOT ok_o THEN 'unknown_object'
            ELSE 'unknown_principal' END AS reason
FROM x WHERE NOT ok_o OR NOT ok_p
"""
SANITIZED_MEMBERS_SQL = """
SELECT DISTINCT member, regexp_replace(member, '[^a-zA-Z0-9]', '_', 'g') AS sanitized FROM memberships
"""
