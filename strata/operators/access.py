"""Access audits over membership, grant and catalog tables.

The tables model a governed catalog as data:

* ``memberships(member, group_name)``: direct membership edges; groups nest.
* ``grant_log(seq, logged_at, action, privilege, object_id, principal)``:
  GRANT / REVOKE entries in ``seq`` order; a REPLACE entry voids all earlier
  grants on its object (a replaced view starts with no grants).
* ``securables(object_id, object_type, parent_id, owner, created_at)``:
  catalogs, schemas, tables, views and functions.
* ``view_uses(view_id, object_id)``: what each view reads directly.
* ``storage_locations(location_id, url, owner)`` and ``lake_files(path, ...)``.

Grants pass from a group to its members, never from a container to its
contents, so every link of a privilege chain is checked separately after
groups are expanded. Joins are equi-joins; hot keys (a group holding most
users, a location holding most files) are left to adaptive skew handling or
to size-checked broadcasts of the small side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import reachable, without_dead_ends
from strata.session import cut_lineage, stored

OBJECT_TYPES = ["TABLE", "VIEW", "FUNCTION"]
OBJECT_PRIVILEGES = ["SELECT", "MODIFY", "EXECUTE"]
FILE_PRIVILEGES = ["READ FILES", "WRITE FILES"]


# --------------------------------------------------------------------------
# groups


def group_closure(memberships: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Every ``(member, group_name)`` such that a chain of edges leads from the
    member to the group; a group on a cycle is a group of itself.

    Only group-to-group edges are iterated (groups are few next to users);
    users then join once to the closed group graph. With ``start``, a table of
    members, only groups above those are visited.
    """
    edges = memberships.select("member", "group_name").where(
        F.col("member").isNotNull() & F.col("group_name").isNotNull()
    ).distinct()
    direct = edges
    if start is not None:
        direct = edges.join(start.select("member").distinct(), "member", "left_semi")
    groups = edges.select(F.col("group_name").alias("member")).distinct()
    nested = edges.join(groups, "member", "left_semi")
    entered = None if start is None else direct.select(F.col("group_name").alias("member"))
    up = reachable(nested, "member", "group_name", entered).select(
        F.col("member").alias("via"), F.col("group_name").alias("ancestor")
    )
    through = direct.join(up, direct["group_name"] == up["via"]).select(
        direct["member"], up["ancestor"].alias("group_name")
    )
    return direct.unionByName(through).distinct()


def membership_cycles(memberships: DataFrame) -> DataFrame:
    """Groups that reach themselves, with the fewest edges on such a cycle.

    Only memberships that may lie on a cycle are followed."""
    pairs = reachable(without_dead_ends(memberships, "member", "group_name"), "member", "group_name")
    return pairs.where(F.col("member") == F.col("group_name")).select(
        "group_name", F.col("depth").alias("shortest_cycle")
    )


def principals(memberships: DataFrame, grant_log: DataFrame) -> DataFrame:
    """All principal names: both membership columns and every granted principal."""
    return (
        memberships.select(F.col("member").alias("principal"))
        .unionByName(memberships.select(F.col("group_name").alias("principal")))
        .unionByName(grant_log.select("principal"))
        .where(F.col("principal").isNotNull())
        .distinct()
    )


def identities(memberships: DataFrame, grant_log: DataFrame) -> DataFrame:
    """``(principal, identity)``: each principal itself plus all of its groups."""
    selfs = principals(memberships, grant_log).select(
        "principal", F.col("principal").alias("identity")
    )
    groups = group_closure(memberships).select(
        F.col("member").alias("principal"), F.col("group_name").alias("identity")
    )
    return selfs.unionByName(groups).distinct()


# --------------------------------------------------------------------------
# grants


def normalized_privilege(c: str = "privilege"):
    return F.upper(F.trim(F.col(c)))


def _latest_entries(log: DataFrame) -> DataFrame:
    """The last GRANT or REVOKE of each triple: its ``last_seq`` and whether it is a grant."""
    return (
        log.where(
            F.col("action").isin("GRANT", "REVOKE")
            & F.col("principal").isNotNull()
            & F.col("privilege").isNotNull()
        )
        .withColumn("privilege", normalized_privilege())
        .groupBy("principal", "object_id", "privilege")
        .agg(
            F.max("seq").alias("last_seq"),
            F.max_by(F.col("action") == "GRANT", "seq").alias("last_is_grant"),
        )
    )


def grants_as_of(grant_log: DataFrame, as_of: datetime) -> DataFrame:
    """The grants in force at a past time, by the entries logged until then, with
    ``granted_at``. ``as_of`` must have a time zone."""
    until = grant_log.where(F.unix_micros("logged_at") <= int(as_of.timestamp() * 1_000_000))
    times = until.groupBy(F.col("seq").alias("grant_seq")).agg(F.max("logged_at").alias("granted_at"))
    return grants_in_force(until).join(times, "grant_seq").select(
        "principal", "object_id", "privilege", "grant_seq", "granted_at"
    )


def lost_by_replacement(grant_log: DataFrame) -> DataFrame:
    """Grants that ended when their object was replaced and weren't issued again:
    the grant, and the first replacement after it."""
    grants = _latest_entries(grant_log).where("last_is_grant")
    replaced = grant_log.where("action = 'REPLACE'").select(
        "object_id", F.col("seq").alias("replace_seq"), F.col("logged_at").alias("lost_at")
    )
    later = grants.join(replaced, "object_id").where("replace_seq > last_seq")
    return later.groupBy("principal", "object_id", "privilege", F.col("last_seq").alias("grant_seq")).agg(
        F.min("replace_seq").alias("replace_seq"), F.min_by("lost_at", "replace_seq").alias("lost_at")
    )


def grants_in_force(grant_log: DataFrame) -> DataFrame:
    """Reduce the log to ``(principal, object_id, privilege, grant_seq)`` in force.

    A triple is in force when, among its GRANT / REVOKE entries and every
    REPLACE entry on the same object, the latest (highest ``seq``) is a GRANT.
    Privileges compare trimmed and upper-cased. One aggregation per triple and
    one per replaced object; both keep fixed-width buffers (``max`` and
    ``max_by`` of a boolean), so they run as hash aggregates with map-side
    partial aggregation.
    """
    log = grant_log.select("seq", "action", "object_id", "principal", "privilege")
    latest = _latest_entries(log)
    replaced = (
        log.where(F.col("action") == "REPLACE")
        .groupBy("object_id")
        .agg(F.max("seq").alias("replaced_seq"))
    )
    return (
        latest.join(replaced, "object_id", "left")
        .where(
            F.col("last_is_grant")
            & (F.col("replaced_seq").isNull() | (F.col("last_seq") > F.col("replaced_seq")))
        )
        .select(
            "principal",
            "object_id",
            "privilege",
            F.col("last_seq").alias("grant_seq"),
        )
    )


def _held(identity: DataFrame, grants: DataFrame) -> DataFrame:
    """Expand grants to every principal whose identities include the grantee."""
    i, g = identity.alias("i"), grants.alias("g")
    return i.join(g, F.col("i.identity") == F.col("g.principal")).select(
        F.col("i.principal"), F.col("g.object_id"), F.col("g.privilege")
    )


def effective_object_access(
    memberships: DataFrame, grant_log: DataFrame, securables: DataFrame
) -> DataFrame:
    """Who can use each table, view and function.

    ``(P, o, p)`` for p in SELECT / MODIFY / EXECUTE when some identity of P
    holds p on o, some identity holds USAGE on o's schema and some identity
    holds USAGE on that schema's catalog (possibly three different identities);
    plus ``(owner, o, 'OWNER')`` for every object with an owner.
    """
    # Three of the joins below need the identities, so they are worked out once.
    ident = stored(identities(memberships, grant_log), "identities")
    gif = grants_in_force(grant_log).where(
        F.col("privilege").isin("USAGE", *OBJECT_PRIVILEGES)
    )
    held = _held(ident, gif)
    usage = held.where(F.col("privilege") == "USAGE").select(
        "principal", F.col("object_id").alias("container")
    ).distinct()
    sec = securables.select("object_id", "object_type", "parent_id", "owner")
    objects = sec.where(F.col("object_type").isin(*OBJECT_TYPES)).select(
        "object_id", F.col("parent_id").alias("schema_id"), "owner"
    )
    schema_parent = sec.select(
        F.col("object_id").alias("schema_id"), F.col("parent_id").alias("catalog_id")
    ).where(F.col("catalog_id").isNotNull())
    # (P, schema) where P has USAGE on the schema and on the schema's catalog.
    usable_schema = (
        usage.withColumnRenamed("container", "schema_id")
        .join(schema_parent, "schema_id")
        .join(
            usage.withColumnRenamed("container", "catalog_id"),
            ["principal", "catalog_id"],
            "left_semi",
        )
        .select("principal", "schema_id")
    )
    granted = (
        held.where(F.col("privilege").isin(*OBJECT_PRIVILEGES))
        .join(objects.select("object_id", "schema_id"), "object_id")
        .join(usable_schema, ["principal", "schema_id"], "left_semi")
        .select("principal", "object_id", "privilege")
    )
    owners = objects.where(F.col("owner").isNotNull()).select(
        F.col("owner").alias("principal"), "object_id", F.lit("OWNER").alias("privilege")
    )
    return granted.unionByName(owners).distinct()


def readable_objects(access: DataFrame, securables: DataFrame) -> DataFrame:
    """``(principal, object_id)`` a principal can read: SELECT or OWNER on a
    table or view, EXECUTE or OWNER on a function."""
    types = securables.select("object_id", "object_type")
    return (
        access.join(types, "object_id")
        .where(
            F.when(
                F.col("object_type") == "FUNCTION",
                F.col("privilege").isin("EXECUTE", "OWNER"),
            ).otherwise(F.col("privilege").isin("SELECT", "OWNER"))
        )
        .select("principal", "object_id")
        .distinct()
    )


def view_indirect_access(
    memberships: DataFrame,
    grant_log: DataFrame,
    securables: DataFrame,
    view_uses: DataFrame,
) -> DataFrame:
    """``(principal, view_id, object_id)``: the principal can read the view, the
    view reads the object directly, and the view's owner can read the object
    (views run with their owner's rights)."""
    access = effective_object_access(memberships, grant_log, securables)
    readable = cut_lineage(readable_objects(access, securables))
    edges = view_uses.select("view_id", "object_id").distinct()
    owners = securables.where(F.col("owner").isNotNull()).select(
        F.col("object_id").alias("view_id"), F.col("owner").alias("principal")
    )
    allowed = (
        edges.join(owners, "view_id")
        .join(readable, ["principal", "object_id"], "left_semi")
        .select("view_id", "object_id")
    )
    viewers = readable.select("principal", F.col("object_id").alias("view_id"))
    return viewers.join(allowed, "view_id").select(
        "principal", "view_id", "object_id"
    ).distinct()


def view_dependency_closure(view_uses: DataFrame) -> DataFrame:
    """Every object each view reads directly or through other views, with the
    fewest edges (``depth``) on such a chain."""
    return reachable(view_uses, "view_id", "object_id").select(
        "view_id", "object_id", "depth"
    )


def dangling_grants(
    grant_log: DataFrame,
    securables: DataFrame,
    storage_locations: DataFrame,
    memberships: DataFrame,
) -> DataFrame:
    """Grants in force naming an object or principal that exists nowhere else."""
    gif = grants_in_force(grant_log)
    known_objects = (
        securables.select("object_id")
        .unionByName(storage_locations.select(F.col("location_id").alias("object_id")))
        .distinct()
        .withColumn("object_known", F.lit(True))
    )
    known_principals = (
        memberships.select(F.col("member").alias("principal"))
        .unionByName(memberships.select(F.col("group_name").alias("principal")))
        .unionByName(securables.select(F.col("owner").alias("principal")))
        .where(F.col("principal").isNotNull())
        .distinct()
        .withColumn("principal_known", F.lit(True))
    )
    flagged = gif.join(known_objects, "object_id", "left").join(
        known_principals, "principal", "left"
    )
    no_obj = F.col("object_known").isNull()
    no_pr = F.col("principal_known").isNull()
    return flagged.where(no_obj | no_pr).select(
        "principal",
        "object_id",
        "privilege",
        "grant_seq",
        F.when(no_obj & no_pr, "both")
        .when(no_obj, "unknown_object")
        .otherwise("unknown_principal")
        .alias("reason"),
    )


# --------------------------------------------------------------------------
# files and storage locations


def location_keys(storage_locations: DataFrame) -> DataFrame:
    """``(location_id, url_key)`` with one trailing '/' removed from the url."""
    return storage_locations.where(F.col("url").isNotNull()).select(
        "location_id", F.regexp_replace("url", "/$", "").alias("url_key")
    )


def path_prefixes(files: DataFrame, path: str = "path", keep_unmatched: bool = False) -> DataFrame:
    """Add ``url_key``: one row per '/' in the path, holding the text before it.

    A location with url key K covers a path exactly when the path starts with
    K + '/', that is when K is one of these prefixes. This turns the prefix
    test into an equi-join, with no cross product. With ``keep_unmatched`` a
    path holding no '/' keeps one row with a NULL key.
    """
    slashes = f"size(split(`{path}`, '/')) - 1"
    prefixes = F.expr(
        f"CASE WHEN {slashes} > 0 THEN transform(sequence(1, {slashes}), "
        f"i -> substring_index(`{path}`, '/', i)) ELSE array() END"
    )
    explode = F.explode_outer if keep_unmatched else F.explode
    return files.withColumn("url_key", explode(prefixes))


def file_locations(lake_files: DataFrame, storage_locations: DataFrame) -> DataFrame:
    """``(path, location_id)`` for every location covering every listed file."""
    locs = location_keys(storage_locations)
    return (
        path_prefixes(lake_files.select("path"))
        .join(locs, "url_key")
        .select("path", "location_id")
        .distinct()
    )


def files_outside_locations(
    lake_files: DataFrame, storage_locations: DataFrame
) -> DataFrame:
    """Distinct file rows that no storage location covers."""
    locs = location_keys(storage_locations).select("url_key").distinct()
    files = lake_files.select("path", "size_bytes", "modified_at")
    covered = path_prefixes(files, keep_unmatched=True).join(
        locs.withColumn("hit", F.lit(1)), "url_key", "left"
    )
    return (
        covered.groupBy("path", "size_bytes", "modified_at")
        .agg(F.count("hit").alias("hits"))
        .where(F.col("hits") == 0)
        .drop("hits")
    )


def _location_grants(grant_log: DataFrame, storage_locations: DataFrame) -> DataFrame:
    """``(url_key, principal, privilege)`` for file grants in force on locations."""
    gif = grants_in_force(grant_log).where(F.col("privilege").isin(*FILE_PRIVILEGES))
    return location_keys(storage_locations).join(
        gif.withColumnRenamed("object_id", "location_id"), "location_id"
    ).select("url_key", "principal", "privilege")


def file_access_audit(
    lake_files: DataFrame, storage_locations: DataFrame, grant_log: DataFrame
) -> DataFrame:
    """``(path, principal, privilege)``: READ / WRITE FILES in force on some
    location covering the path. Groups are listed as granted, not expanded."""
    grants = _location_grants(grant_log, storage_locations)
    return (
        path_prefixes(lake_files.select("path"))
        .join(grants, "url_key")
        .select("path", "principal", "privilege")
        .distinct()
    )


def principal_file_access(
    principal: str,
    lake_files: DataFrame,
    storage_locations: DataFrame,
    grant_log: DataFrame,
    memberships: DataFrame,
) -> DataFrame:
    """Files one principal can read or write through its own and its groups'
    file grants: ``(path, can_read, can_write)``."""
    spark = memberships.sparkSession
    me = spark.createDataFrame([(principal,)], "member string")
    groups = group_closure(memberships, start=me).select(
        F.col("group_name").alias("identity")
    )
    ids = groups.unionByName(me.select(F.col("member").alias("identity"))).distinct()
    grants = _location_grants(grant_log, storage_locations).join(
        ids, F.col("principal") == F.col("identity"), "left_semi"
    )
    grants = grants.select("url_key", "privilege").distinct()
    return (
        path_prefixes(lake_files.select("path"))
        .join(grants, "url_key")
        .groupBy("path")
        .agg(
            F.bool_or(F.col("privilege") == "READ FILES").alias("can_read"),
            F.bool_or(F.col("privilege") == "WRITE FILES").alias("can_write"),
        )
    )


def is_member(memberships: DataFrame, principal: str, group: str) -> bool:
    """Whether nested membership leads from ``principal`` to ``group``.

    Answered once with a Spark job over the membership edges; the caller puts
    the answer into its plan as a literal."""
    spark = memberships.sparkSession
    me = spark.createDataFrame([(principal,)], "member string")
    closure = group_closure(memberships, start=me)
    return not closure.where(F.col("group_name") == group).isEmpty()
