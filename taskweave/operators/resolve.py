"""Resolving names to keys, and nested listings of the hierarchy.

Lookups that the task tables need (venture by name or slug, area text to a
domain or venture) are written as equi-joins against a small *key table*
built from the dimension: every spelling that may match becomes a row
(key, tier, id), one winner is kept per key with ``min_by`` on (tier, id),
and the input then meets exactly one candidate per key.  That replaces the
OR-conditions and "first row wins" lookups of a row-at-a-time resolver with
a deterministic hash or broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.operators.common import name_lookup


def _winners(candidates: DataFrame, key: str = "key") -> DataFrame:
    """One candidate per key: the lowest (tier, id)."""
    payload = [c for c in candidates.columns if c not in (key, "tier")]
    return candidates.groupBy(key).agg(
        F.min_by(F.struct(*payload), F.struct("tier", "id")).alias("w")
    ).select(key, *[F.col(f"w.{c}").alias(c) for c in payload])


def venture_keys(ventures: DataFrame, domains: DataFrame | None = None) -> DataFrame:
    """(key, id, domain_id): lower-cased slug and name of each venture, a
    slug match beating a name match, then the lowest venture id.

    With ``domains`` (the older resolver's fallback), a lower-cased domain
    name that matches no venture resolves to the domain's venture with the
    lowest id."""
    def spelling(column: str, tier: int) -> DataFrame:
        return ventures.select(
            F.lower(F.col(column)).alias("key"), F.lit(tier).alias("tier"), "id",
            F.col("primary_domain_id").alias("domain_id"))
    candidates = spelling("slug", 0).unionByName(spelling("name", 1))
    if domains is not None:
        by_domain = domains.select(F.lower("name").alias("key"),
                                   F.col("id").alias("domain_id")).join(
            ventures.select("id", F.col("primary_domain_id").alias("domain_id")), "domain_id")
        candidates = candidates.unionByName(by_domain.select(
            "key", F.lit(2).alias("tier"), "id", "domain_id"))
    return _winners(candidates)


def resolve_venture(texts: DataFrame, ventures: DataFrame, column: str = "venture",
                    domains: DataFrame | None = None) -> DataFrame:
    """Each distinct non-NULL venture text with its venture and domain.

    Matching ignores case but not surrounding spaces.  No match leaves the
    ids NULL and sets ``error`` to ``Venture not found: <text>`` (with the
    domain fallback, ``Venture or domain not found: <text>``).
    """
    distinct = texts.where(F.col(column).isNotNull()).select(
        F.col(column).alias("venture_text")).distinct()
    return resolve_venture_column(distinct, ventures, "venture_text", domains).select(
        "venture_text", "venture_id", "domain_id", "error")


def resolve_venture_column(df: DataFrame, ventures: DataFrame, column: str,
                           domains: DataFrame | None = None) -> DataFrame:
    """``df`` plus venture_id, domain_id and error for its ``column`` text;
    ``domains`` turns on the domain-name fallback.  NULL text is not found."""
    keys = venture_keys(ventures, domains).select(
        "key", F.col("id").alias("venture_id"), "domain_id")
    joined = df.withColumn("key", F.lower(F.col(column))).join(keys, "key", "left").drop("key")
    message = "Venture not found: " if domains is None else "Venture or domain not found: "
    error = F.when(F.col("venture_id").isNull(), F.concat(F.lit(message), F.coalesce(F.col(column), F.lit(""))))
    return joined.withColumn("error", error)


def resolve_area_slug(projects: DataFrame, ventures: DataFrame, domains: DataFrame) -> DataFrame:
    """Resolve each project's area text: a venture slug gives that venture
    and its domain; else a domain slug gives the domain and, as venture, the
    domain's venture named like the project (lowest id); else an error."""
    rows = projects.where(F.col("area").isNotNull()).select(
        F.col("id").alias("project_id"), F.lower(F.col("area")).alias("a"), "area",
        F.lower(F.col("name")).alias("project_key"))
    by_venture_slug = _winners(ventures.select(
        F.col("slug").alias("a"), F.lit(0).alias("tier"), "id",
        F.col("primary_domain_id").alias("v_domain")), key="a").select(
        "a", F.col("id").alias("v_id"), "v_domain")
    by_domain_slug = _winners(domains.select(
        F.col("slug").alias("a"), F.lit(0).alias("tier"), "id"), key="a").select(
        "a", F.col("id").alias("d_id"))
    named_venture = ventures.groupBy(
        F.col("primary_domain_id").alias("d_id"), F.lower("name").alias("project_key")
    ).agg(F.min("id").alias("named_venture"))
    joined = (
        rows.join(by_venture_slug, "a", "left").join(by_domain_slug, "a", "left")
        .join(named_venture, ["d_id", "project_key"], "left")
    )
    venture_hit = F.col("v_id").isNotNull()
    domain_hit = F.col("d_id").isNotNull()
    return joined.select(
        "project_id",
        F.when(venture_hit, F.col("v_domain")).when(domain_hit, F.col("d_id")).alias("domain_id"),
        F.when(venture_hit, F.col("v_id")).when(domain_hit, F.col("named_venture"))
        .alias("venture_id"),
        F.when(~venture_hit & ~domain_hit,
               F.concat(F.lit('Area "'), F.col("area"),
                        F.lit('" could not be resolved to a domain or venture'))).alias("error"),
    )


def area_candidates(area_map: DataFrame, domains: DataFrame, ventures: DataFrame) -> DataFrame:
    """Key table for legacy area names: (key, resolved_type, domain_id,
    venture_id), the alias map first, then domain slugs, then venture slugs.
    A map row with a venture resolves to the venture and its own domain."""
    venture_domain = ventures.select(F.col("id").alias("venture_id"),
                                     F.col("primary_domain_id").alias("v_domain"))
    mapped = area_map.join(venture_domain, "venture_id", "left").select(
        F.col("legacy_area_key").alias("key"), F.lit(1).alias("tier"),
        F.lit("").alias("id"),
        F.when(F.col("venture_id").isNotNull(), F.lit("venture")).otherwise(F.lit("domain"))
        .alias("resolved_type"),
        F.when(F.col("venture_id").isNotNull(), F.col("v_domain")).otherwise(F.col("domain_id"))
        .alias("domain_id"),
        "venture_id",
    )
    by_domain = domains.select(
        F.col("slug").alias("key"), F.lit(2).alias("tier"), "id",
        F.lit("domain").alias("resolved_type"), F.col("id").alias("domain_id"),
        F.lit(None).cast("string").alias("venture_id"))
    by_venture = ventures.select(
        F.col("slug").alias("key"), F.lit(3).alias("tier"), "id",
        F.lit("venture").alias("resolved_type"), F.col("primary_domain_id").alias("domain_id"),
        F.col("id").alias("venture_id"))
    return _winners(mapped.unionByName(by_domain).unionByName(by_venture)).drop("id")


def resolve_area(values: DataFrame, area_map: DataFrame, domains: DataFrame,
                 ventures: DataFrame, column: str = "area") -> DataFrame:
    """Resolve each distinct non-NULL area text (lower-cased and trimmed)
    through the alias map, then domain slugs, then venture slugs.  Unresolved
    values give no row."""
    distinct = values.where(F.col(column).isNotNull()).select(
        F.col(column).alias("area")).distinct()
    resolved = distinct.withColumn("key", F.lower(F.trim("area"))).join(
        area_candidates(area_map, domains, ventures), "key", "inner")
    slugs_d = domains.select(F.col("id").alias("domain_id"), F.col("slug").alias("domain_slug"))
    slugs_v = ventures.select(F.col("id").alias("venture_id"),
                              F.col("slug").alias("venture_slug"))
    return resolved.join(slugs_d, "domain_id", "left").join(slugs_v, "venture_id", "left").select(
        "area", "resolved_type", "domain_slug",
        F.when(F.col("resolved_type") == "venture", F.col("venture_slug")).alias("venture_slug"),
        "domain_id",
        F.when(F.col("resolved_type") == "venture", F.col("venture_id")).alias("venture_id"),
    )


# ---------------------------------------------------------------- listings

def project_domains(projects: DataFrame, domains: DataFrame, ventures: DataFrame) -> DataFrame:
    """Projects with their domain and venture names; projects missing either
    parent drop out (inner joins)."""
    return (
        projects.join(name_lookup(domains, "domain_id", "domain_name"), "domain_id", "inner")
        .join(name_lookup(ventures, "venture_id", "venture_name"), "venture_id", "inner")
        .select(*projects.columns, "domain_name", "venture_name")
    )


def _nested(children: DataFrame, key: str, order: list[str], fields: list[str],
            alias: str) -> DataFrame:
    """Per ``key``: the children as an array of structs of ``fields``,
    sorted by ``order``."""
    sort_key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                        *[F.col(c) for c in fields])
    collected = children.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(sort_key)).alias("_items"))
    return collected.select(
        key,
        F.transform("_items", lambda e: F.struct(*[e[c].alias(c) for c in fields])).alias(alias),
    )


def _or_empty(column: str, element_type: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast(f"array<{element_type}>"))


def nest_domains(domains: DataFrame, ventures: DataFrame) -> DataFrame:
    """Each domain with its ventures (id, slug, name), ordered by name then
    id; an empty list when it has none."""
    children = ventures.select(F.col("primary_domain_id").alias("id_"), "id", "slug", "name")
    nested = _nested(children, "id_", ["name", "id"], ["id", "slug", "name"], "ventures")
    return domains.join(nested.withColumnRenamed("id_", "id"), "id", "left").select(
        "id", "slug", "name",
        _or_empty("ventures", "struct<id:string,slug:string,name:string>").alias("ventures"))


def nest_ventures(ventures: DataFrame, domains: DataFrame, projects: DataFrame) -> DataFrame:
    """Each venture with its domain as a record (NULL when unknown) and its
    projects (id, name, status) ordered by name then id."""
    domain = domains.select(
        F.col("id").alias("primary_domain_id"),
        F.struct("id", "slug", "name").alias("domain"))
    children = projects.select(F.col("venture_id").alias("id_"), "id", "name", "status")
    nested = _nested(children, "id_", ["name", "id"], ["id", "name", "status"], "projects")
    return (
        ventures.join(domain, "primary_domain_id", "left")
        .join(nested.withColumnRenamed("id_", "id"), "id", "left")
        .select("id", "slug", "name", "domain",
                _or_empty("projects", "struct<id:string,name:string,status:string>")
                .alias("projects"))
    )


# ------------------------------------------------------------ task counts

def _tasks_per_project(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("project_id").agg(F.count(F.lit(1)).alias("task_count"))


def tasks_by_owner(tasks: DataFrame, projects: DataFrame, owners: DataFrame,
                   owner_key: str = "venture_id") -> DataFrame:
    """Task counts per owner name (venture by default) reached through the
    task's project, with ``No project`` and ``No brand`` buckets for missing
    or dangling links.  Tasks are counted per project before any join."""
    per_project = _tasks_per_project(tasks)
    project_owner = projects.select(
        F.col("id").alias("project_id"), F.col(owner_key).alias("owner_id"),
        F.lit(True).alias("project_found"))
    owner_names = owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner"))
    labelled = per_project.join(project_owner, "project_id", "left").join(
        owner_names, "owner_id", "left")
    brand = (
        F.when(F.col("project_found").isNull(), F.lit("No project"))
        .when(F.col("owner").isNull(), F.lit("No brand"))
        .otherwise(F.col("owner"))
    )
    return labelled.groupBy(brand.alias("brand")).agg(
        F.sum("task_count").cast("bigint").alias("task_count"))


def tasks_by_project(tasks: DataFrame, projects: DataFrame, owners: DataFrame,
                     owner_key: str = "venture_id") -> DataFrame:
    """Task counts per project id (NULL included) with project and brand
    labels: ``No project`` for NULL, ``Unknown project`` for an id that
    matches no project, ``No brand`` when the owner is missing."""
    per_project = _tasks_per_project(tasks)
    project_info = projects.select(F.col("id").alias("project_id"),
                                   F.col("name").alias("name"), F.col(owner_key).alias("owner_id"),
                                   F.lit(True).alias("found"))
    owner_names = owners.select(F.col("id").alias("owner_id"), F.col("name").alias("owner"))
    labelled = per_project.join(project_info, "project_id", "left").join(
        owner_names, "owner_id", "left")
    return labelled.select(
        "project_id",
        F.when(F.col("project_id").isNull(), F.lit("No project"))
        .when(F.col("found").isNull(), F.lit("Unknown project"))
        .otherwise(F.col("name")).alias("project_name"),
        F.coalesce(F.col("owner"), F.lit("No brand")).alias("brand"),
        "task_count",
    )
