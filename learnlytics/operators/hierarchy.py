"""Operators over the path-encoded category tree.

Each category row stores ``path``, the '/'-separated ids from the root down to
itself (``/12/57/301``), plus ``parent`` and ``depth``. Flattening reads the
ancestors from the path alone, with column expressions and one lookup join per
level; no recursion and no graph library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.paths import ancestor_level, path_length, split_path


def max_path_length(categories: DataFrame, path_col: str = "path") -> DataFrame:
    """One row: the longest split path, the ancestor levels it needs, the row count."""
    lengths = categories.select(path_length(path_col).alias("n"))
    return lengths.agg(
        F.max("n").cast("int").alias("max_lenght"),
        F.greatest(F.coalesce(F.max("n"), F.lit(0)) - F.lit(2), F.lit(0)).cast("int").alias("levels"),
        F.count(F.lit(1)).alias("categories"),
    )


def flatten_hierarchy(categories: DataFrame, levels: int, id_col: str = "id",
                      name_col: str = "name", path_col: str = "path",
                      parent_col: str = "parent", depth_col: str = "depth",
                      visible_col: str = "visible") -> DataFrame:
    """One row per category with its first ``levels`` strict ancestors and their names.

    Output columns: ``categoryid, category_name, lvl_1..lvl_n, category_lvl1..
    category_lvln, depth, parent, path, lenght, category_visible``. Ancestors
    come from the path only; stored ``depth`` and ``parent`` are passed through.
    A path naming a missing category keeps the id and gets a NULL name.
    """
    base = categories.select(
        F.col(id_col).alias("categoryid"),
        F.col(name_col).alias("category_name"),
        *[ancestor_level(path_col, i).alias(f"lvl_{i}") for i in range(1, levels + 1)],
        F.col(depth_col).alias("depth"),
        F.col(parent_col).alias("parent"),
        F.col(path_col).alias("path"),
        path_length(path_col).cast("int").alias("lenght"),
        F.col(visible_col).alias("category_visible"),
    )
    names = categories.select(F.col(id_col).alias("_anc_id"), F.col(name_col).alias("_anc_name"))
    out = base
    for i in range(1, levels + 1):
        # One left lookup per level; the category table is a small dimension,
        # so adaptive execution broadcasts it when its measured size allows.
        level_names = names.withColumnsRenamed(
            {"_anc_id": f"_id_{i}", "_anc_name": f"category_lvl{i}"})
        out = out.join(level_names, out[f"lvl_{i}"] == level_names[f"_id_{i}"], "left").drop(f"_id_{i}")
    ordered = (["categoryid", "category_name"]
               + [f"lvl_{i}" for i in range(1, levels + 1)]
               + [f"category_lvl{i}" for i in range(1, levels + 1)]
               + ["depth", "parent", "path", "lenght", "category_visible"])
    return out.select(*ordered)


def path_ancestors(categories: DataFrame, id_col: str = "id",
                   path_col: str = "path") -> DataFrame:
    """``(id, position, ancestor)`` for every strict ancestor id in each path."""
    parts = split_path(path_col)
    return (categories.select(F.col(id_col).alias("id"),
                              F.posexplode(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))))
                              .alias("position", "piece"))
            .select("id", (F.col("position") + 1).alias("position"),
                    F.col("piece").cast("long").alias("ancestor")))


def walk_parent_links(categories: DataFrame, checkpoint_every: int = 4,
                      id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Follow parent links upward from every category.

    Returns ``(id, chain, complete)``: ``chain`` holds the ids visited, starting
    with the category itself; the walk stops at parent 0 (``complete`` true),
    at a parent no row has, or before an id would repeat. Each round is one
    lookup join against the category table; finished walks leave the loop and
    the state is checkpointed every ``checkpoint_every`` rounds, so lineage
    stays short however deep the tree is.
    """
    links = categories.select(F.col(id_col).alias("_node"), F.col(parent_col).alias("_up"))
    state = categories.select(F.col(id_col).alias("id"), F.array(F.col(id_col)).alias("chain"),
                              F.col(parent_col).alias("next"))
    finished = []
    rounds = 0
    while True:
        stepped = state.join(links, state["next"] == links["_node"], "left")
        at_root = F.coalesce(F.col("next") == 0, F.lit(False))
        stop = at_root | F.col("_node").isNull() | F.array_contains("chain", F.col("next"))
        finished.append(stepped.where(stop).select("id", "chain", at_root.alias("complete")))
        state = stepped.where(~stop).select(
            "id", F.concat("chain", F.array(F.col("next"))).alias("chain"), F.col("_up").alias("next"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
            done = finished[0]
            for part in finished[1:]:
                done = done.unionByName(part)
            finished = [done.checkpoint(eager=True)]
        if state.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def path_consistency(categories: DataFrame) -> DataFrame:
    """Each category's parent chain rebuilt and compared with its stored path and depth."""
    walks = walk_parent_links(categories)
    stored = categories.select(F.col("id").alias("_id"), F.col("path").alias("_path"),
                               F.col("depth").alias("_depth"))
    rebuilt = walks.select("id", F.concat(F.lit("/"), F.array_join(
        F.transform(F.reverse("chain"), lambda x: x.cast("string")), "/")).alias("computed_path"),
        F.size("chain").cast("int").alias("computed_depth"), "complete")
    joined = rebuilt.join(stored, rebuilt["id"] == stored["_id"])
    return joined.select("id", "computed_path", "computed_depth", "complete",
                         (F.col("computed_path") == F.col("_path")).alias("path_matches"),
                         (F.col("computed_depth") == F.col("_depth")).alias("depth_matches"))


def path_pieces(path: str = "path"):
    """All ids named in a path (ancestors and the node itself)."""
    parts = split_path(path)
    return F.transform(F.filter(parts, lambda p: p != ""), lambda p: p.cast("long"))


def subtree_rollup(categories: DataFrame, courses: DataFrame) -> DataFrame:
    """Per category: direct courses, courses anywhere below it by path, child categories."""
    cats = categories.select("id", "parent", "path")
    direct = courses.groupBy(F.col("category").alias("_c")).agg(F.count(F.lit(1)).alias("direct_courses"))
    placed = courses.select(F.col("id").alias("_course"), "category").join(
        cats.select(F.col("id").alias("_cat"), "path"), F.col("category") == F.col("_cat"))
    below = (placed.select("_course", F.explode(F.array_distinct(path_pieces("path"))).alias("_s"))
             .groupBy("_s").agg(F.count(F.lit(1)).alias("subtree_courses")))
    children = cats.groupBy(F.col("parent").alias("_p")).agg(F.count(F.lit(1)).alias("child_categories"))
    out = (cats.join(direct, cats["id"] == direct["_c"], "left")
           .join(below, cats["id"] == below["_s"], "left")
           .join(children, cats["id"] == children["_p"], "left"))
    return out.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("direct_courses", "subtree_courses", "child_categories")])


def orphaned_categories(categories: DataFrame) -> DataFrame:
    """Categories whose path names a missing ancestor or whose parent is missing."""
    known = categories.select(F.col("id").alias("_k"), F.lit(True).alias("_present"))
    anc = path_ancestors(categories)
    missing = (anc.join(known, anc["ancestor"] == known["_k"], "left").where(F.col("_present").isNull())
               .groupBy(F.col("id").alias("_mid"))
               .agg(F.array_sort(F.collect_list(F.struct("position", "ancestor"))).alias("_m"))
               .select("_mid", F.transform("_m", lambda s: s["ancestor"]).alias("missing_ids")))
    parents = categories.select("id", "path", "parent").join(
        known, F.col("parent") == known["_k"], "left")
    flagged = parents.select("id", "path", ((F.col("parent") != 0) & F.col("_present").isNull())
                             .alias("parent_missing"))
    out = flagged.join(missing, flagged["id"] == missing["_mid"], "left")
    return (out.where(F.col("parent_missing") | F.col("missing_ids").isNotNull())
            .select("id", "path", F.coalesce("missing_ids", F.array().cast("array<bigint>")).alias("missing_ids"),
                    "parent_missing"))


def chain_ends(nodes: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """Follow links from every node to the last one: ``id``, ``end`` and ``steps``.

    A node whose link is NULL or names no node is its own end. Nodes whose links run into
    a circle are left out. Each round doubles the steps taken, so a chain of a million
    links takes 20 rounds; circles are known by a round in which no node arrives, as the
    nodes along an unfinished chain would.
    """
    known = nodes.select(F.col(id_col).alias("_known"))
    state = (nodes.join(known, nodes[link_col] == known["_known"], "left")
             .select(F.col(id_col).alias("id"), F.coalesce("_known", id_col).alias("end"),
                     F.col("_known").isNotNull().cast("long").alias("steps")).checkpoint())
    waiting = None
    while True:
        ahead = state.select(F.col("id").alias("_at"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        state = (state.join(ahead, state["end"] == ahead["_at"])
                 .select("id", F.col("_end").alias("end"), (F.col("steps") + F.col("_steps")).alias("steps"),
                         (F.col("_steps") == 0).alias("arrived")).checkpoint())
        left = state.where(~F.col("arrived")).count()
        if left in (0, waiting):
            return state.where("arrived").drop("arrived")
        waiting = left
