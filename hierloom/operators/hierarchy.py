"""Reporting-line walks over the current rows, run level by level on the executors.

Every walk is an iterated equi-join of a frontier with the current reporting
edges.  The driver only learns whether the frontier is empty.  Each level is
checkpointed to the shared checkpoint folder, so lineage stays one level deep
and a lost executor recomputes at most one join.  The edge table is broadcast
only after its row count is checked against ``broadcast_rows``; beyond that the
join is shuffled and adaptive execution splits the partitions of hot
supervisor ids (ids near the root are named by most walks).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.operators.history import current_rows
from hierloom.operators.ordering import asc, desc, first_per_group
from hierloom.operators.lineage import DEFAULT_BROADCAST_ROWS
from hierloom.operators.lineage import broadcast_within as _sized
from hierloom.operators.lineage import materialise as _materialise


def _contains(path, value):
    return F.coalesce(F.array_contains(path, value), F.lit(False))


def lookups_by_level(rows: DataFrame, named: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Iterator[DataFrame]:
    """What every next level of an upward walk has to be joined with, from materialised ``rows`` with _up and _up_next.

    Walks begin at the ids in ``named`` (_up).  From one level to the next, only ids that
    the rows before name as supervisors are left, so the rows soon are few enough to be
    broadcast, and walks that meet under one head are never gathered in one task.
    """
    named = named.unionByName(rows.select(F.col("_up_next").alias("_up")))
    while rows.count() > broadcast_rows:
        rows = _materialise(rows.join(_sized(_materialise(named.distinct()), broadcast_rows), "_up", "left_semi"))
        yield _sized(rows, broadcast_rows)
        named = rows.select(F.col("_up_next").alias("_up"))
    while True:
        yield F.broadcast(rows)


def hierarchy_closure(history: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every upward step from each current row through current supervisors.

    Depth 1 is the row itself; each following step moves to every current row
    of the previous step's supervisor.  A step whose id is already on the path
    is flagged as a cycle and ends its walk, so every walk ends on any graph.
    Duplicate current rows give separate walks.
    """
    rows = current_rows(history)
    edges = _materialise(rows.where(F.col("emp").isNotNull()).select(
        F.col("emp").alias("_up"), F.col("suprvsr").alias("_up_next")))
    lookups = lookups_by_level(edges, rows.select(F.col("suprvsr").alias("_up")), broadcast_rows)
    frontier = _materialise(rows.select(
        F.col("emp").alias("descendant"),
        F.col("emp").alias("ancestor"),
        F.lit(1).cast("bigint").alias("depth"),
        F.array(F.col("emp")).alias("path"),
        F.lit(False).alias("cycle"),
        F.col("suprvsr").alias("_next"),
    ))
    levels = [frontier]
    while True:
        step = (
            frontier.where(~F.col("cycle") & F.col("_next").isNotNull())
            .join(next(lookups), F.col("_next") == F.col("_up"), "inner")
            .select(
                "descendant",
                F.col("_up").alias("ancestor"),
                (F.col("depth") + 1).alias("depth"),
                F.array_append(F.col("path"), F.col("_up")).alias("path"),
                _contains(F.col("path"), F.col("_up")).alias("cycle"),
                F.col("_up_next").alias("_next"),
            )
        )
        step = _materialise(step)
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    closure = levels[0]
    for level in levels[1:]:
        closure = closure.unionByName(level)
    return closure.drop("_next")


def subordinate_counts(history: DataFrame) -> DataFrame:
    """Per current supervisor, the steps of ``hierarchy_closure`` at depth 2 (direct) and from depth 2 on (total)."""
    return subordinate_counts_over(current_rows(history))


def subordinate_counts_over(rows: DataFrame) -> DataFrame:
    """``subordinate_counts`` over any set of reporting rows, in a number of jobs that grows with the logarithm of the depth.

    Ids may be of any type.  Lines that end are never stored: each round adds to every
    manager what has arrived below it and doubles the reach of its edges.  Only walks
    inside the loops need paths, to stop at the first id that comes again.
    """
    edges = _materialise(rows.groupBy("emp", "suprvsr").agg(F.count(F.lit(1)).alias("n")))
    looping = _ids_reaching_loops(edges)
    named = edges.where(F.col("suprvsr").isNotNull())
    ending = named.join(looping.select(F.col("id").alias("suprvsr")), "suprvsr", "left_anti")
    walks = _walks_in_loops(edges, looping)
    outside = named.join(looping.select(F.col("id").alias("emp")), "emp", "left_anti")
    entering = outside.groupBy(F.col("suprvsr").alias("first")).agg(F.sum("n").alias("entering"))
    walks = walks.join(entering, "first", "left")
    steps, entering = F.size("path"), F.coalesce("entering", F.lit(0)) * F.col("n")
    own = F.col("n") * (steps >= 2).cast("bigint")
    in_loops = walks.select(
        F.element_at("path", -1).alias("emp"),
        (F.when(steps == 1, entering).otherwise(F.col("n") * (steps == 2).cast("bigint"))).alias("direct"),
        (entering + own).alias("total"))

    direct = ending.groupBy(F.col("suprvsr").alias("id")).agg(F.sum("n").alias("direct"), F.sum("n").alias("total"))
    leaving = walks.where(~F.col("cycle") & F.col("next").isNotNull()).join(
        looping.select(F.col("id").alias("next")), "next", "left_anti")
    arrived = _materialise(
        direct.unionByName(leaving.select(F.col("next").alias("id"), F.lit(0).cast("bigint").alias("direct"), (entering + own).alias("total")))
        .groupBy("id").agg(F.sum("direct").alias("direct"), F.sum("total").alias("total")))
    jumps = _materialise(
        named.join(looping.select(F.col("id").alias("emp")), "emp", "left_anti")
        .join(arrived.select(F.col("id").alias("emp")), "emp", "left_semi")
        .select(F.col("emp").alias("id"), F.col("suprvsr").alias("to"), "n"))
    while not jumps.isEmpty():
        passed = arrived.join(jumps, "id").select(
            F.col("to").alias("id"), F.lit(0).cast("bigint").alias("direct"), (F.col("total") * F.col("n")).alias("total"))
        arrived = _materialise(arrived.unionByName(passed).groupBy("id").agg(F.sum("direct").alias("direct"), F.sum("total").alias("total")))
        ahead = jumps.select(F.col("id").alias("to"), F.col("to").alias("end"), F.col("n").alias("m"))
        jumps = _materialise(jumps.join(ahead, "to").groupBy("id", F.col("end").alias("to")).agg(F.sum(F.col("n") * F.col("m")).alias("n")))

    # Every current row of a manager counts as a step of its own.
    copies = edges.groupBy("emp").agg(F.sum("n").alias("n"))
    elsewhere = arrived.withColumnRenamed("id", "emp").join(copies, "emp").select(
        "emp", (F.col("direct") * F.col("n")).alias("direct"), (F.col("total") * F.col("n")).alias("total"))
    return elsewhere.unionByName(in_loops).groupBy("emp").agg(
        F.sum("direct").cast("bigint").alias("direct_reportees"),
        F.sum("total").cast("bigint").alias("total_reportees")).where(F.col("total_reportees") > 0)


def _ids_reaching_loops(edges: DataFrame) -> DataFrame:
    """Supervisor ids from which some upward line never ends.

    Every round doubles the length of the lines looked at.  Among lines that end there
    is one of every length up to the longest, so once a round loses no id, the ids that
    are left lead into loops.
    """
    upward = edges.where(F.col("emp").isNotNull() & F.col("suprvsr").isNotNull()).select(
        F.col("emp").alias("id"), F.col("suprvsr").alias("to"))
    supervisors = upward.select(F.col("to").alias("id")).distinct()
    jumps = _materialise(upward.join(supervisors, "id", "left_semi"))
    before, left = None, jumps.select("id").distinct().count()
    while left and left != before:
        ahead = jumps.select(F.col("id").alias("to"), F.col("to").alias("end"))
        jumps = _materialise(jumps.join(ahead, "to").select("id", F.col("end").alias("to")).distinct())
        before, left = left, jumps.select("id").distinct().count()
    return _materialise(jumps.select("id").distinct())


def _walks_in_loops(edges: DataFrame, looping: DataFrame) -> DataFrame:
    """(first, path, next, cycle, n) of every upward walk through ``looping`` ids, up to the first id that comes again.

    All beginnings of a walk are walks too.  ``n`` counts the repeated rows along it, and
    ``next`` is the supervisor after it.  A round appends all known walks to the longest.
    """
    walks = _materialise(edges.join(looping.select(F.col("id").alias("emp")), "emp", "left_semi").select(
        F.col("emp").alias("first"), F.array("emp").alias("path"), F.col("suprvsr").alias("next"), F.lit(False).alias("cycle"), "n"))
    length = 1
    while True:
        open_ends = walks.where((F.size("path") == length) & ~F.col("cycle"))
        ahead = walks.select(*[F.col(c).alias(f"_{c}") for c in walks.columns])
        inner = F.slice("_path", F.lit(1), F.size("_path") - 1)
        longer = _materialise(
            open_ends.join(ahead, F.col("next") == F.col("_first"))
            .where(~F.arrays_overlap("path", inner))
            .select(
                "first", F.concat("path", "_path").alias("path"), F.col("_next").alias("next"),
                (F.col("_cycle") | F.array_contains("path", F.element_at("_path", -1))).alias("cycle"),
                (F.col("n") * F.col("_n")).alias("n")))
        if longer.isEmpty():
            return walks
        walks, length = _materialise(walks.unionByName(longer)), 2 * length


def top_managers(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` emps with most total, then direct, subordinates, ranked 1..n.

    The limit is the report itself: a distributed top-k keeps ``n`` rows per
    partition, and the final numbering runs over at most ``n`` rows.
    """
    order = [F.col("total_reportees").desc(), F.col("direct_reportees").desc(), asc("emp")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "emp", "direct_reportees", "total_reportees",
    )


def parent_map(history: DataFrame) -> DataFrame:
    """Each id's parent: the supervisor on its current row with the latest start, then least supervisor."""
    chosen = first_per_group(current_rows(history), ["emp"], [desc("rpt_st_dt"), asc("suprvsr")])
    return chosen.select(F.col("emp").alias("_id"), F.col("suprvsr").alias("_parent"))


def _blocked(candidate: Column) -> Column:
    """A chain never continues to a NULL or '' id, nor back to the row's own emp."""
    return candidate.isNull() | (candidate == F.lit("")) | F.coalesce(candidate == F.col("emp"), F.lit(False))


def chains_from_every_id(parents: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """For every id, the walk up its parents: the id, its parent, ... as an array.

    The walk stops after an id with no current row, before a NULL or '' parent
    and before an id already on it.  It is built by pointer doubling: each id
    holds a prefix ``seg`` of its walk and the id ``nxt`` the walk continues
    from; every round appends the prefix held by ``nxt`` (cut before its first
    id already on the walk), so prefixes double in length and a walk of depth
    D needs about log2(D) rounds, each one join of the ids still open with the
    table of all ids.  Ids named only as parents get a walk of themselves.
    That table is broadcast only while the ids it holds (id, prefix and next
    id of every row) number at most ``broadcast_rows``.
    """
    own = parents.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"),
        F.array(F.col("_id")).alias("seg"),
        F.when(_blocked_id(F.col("_parent")), F.lit(None).cast("string")).otherwise(F.col("_parent")).alias("nxt"),
    )
    named = parents.where(~_blocked_id(F.col("_parent"))).select(F.col("_parent").alias("id")).distinct()
    rowless = named.join(own.select("id"), "id", "left_anti").select(
        "id", F.array(F.col("id")).alias("seg"), F.lit(None).cast("string").alias("nxt"))
    state = _materialise(own.unionByName(rowless))
    while True:
        # One aggregate per round: whether any walk is still open, and how many
        # ids all walks hold.  Prefixes grow every round, so the broadcast check
        # bounds the ids held (the table's size), not just its row count.
        still_open, held = state.agg(
            F.count_if(F.col("nxt").isNotNull()), F.sum(F.size(F.col("seg")) + 2)).first()
        if not still_open:
            return state.select("id", F.col("seg").alias("chain"))
        open_ids = state.where(F.col("nxt").isNotNull())
        ahead = state.select(F.col("id").alias("_a_id"), F.col("seg").alias("_a_seg"),
                             F.col("nxt").alias("_a_nxt"))
        if held <= broadcast_rows:
            ahead = F.broadcast(ahead)
        joined = open_ids.join(ahead, F.col("nxt") == F.col("_a_id"), "inner")
        # 0-based position of the first id of the appended prefix already on the walk.
        repeat = F.array_min(F.transform(
            F.col("_a_seg"), lambda e, i: F.when(F.array_contains(F.col("seg"), e), i)))
        # Computed in its own step: in one select with the new ``seg`` the lambda would read that alias.
        stepped = joined.withColumn("_repeat", repeat).select(
            "id",
            F.when(F.col("_repeat").isNull(), F.concat(F.col("seg"), F.col("_a_seg")))
            .otherwise(F.concat(F.col("seg"), F.slice(F.col("_a_seg"), 1, F.col("_repeat")))).alias("seg"),
            F.when(F.col("_repeat").isNull(), F.col("_a_nxt")).alias("nxt"),
        )
        state = _materialise(state.where(F.col("nxt").isNull()).unionByName(stepped))


def _blocked_id(candidate: Column) -> Column:
    return candidate.isNull() | (candidate == F.lit(""))


def chains_of(parents: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(emp, chain): the ids above every _id of ``parents``, which has one row per _id."""
    parents = _materialise(parents.where(F.col("_id").isNotNull()))
    walks = chains_from_every_id(parents, broadcast_rows)
    return walks.join(parents.select(F.col("_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("emp"), F.slice("chain", F.lit(2), F.size("chain")).alias("chain"))


def supervisor_chains(history: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The rebuilt chain of supervisors for every distinct current (emp, suprvsr) pair.

    The chain starts at suprvsr and follows each id's parent.  It stops after an
    id with no current row, before a NULL or '' parent, and before an id already
    on the chain or equal to the emp.  Returns emp, suprvsr, chain (array).
    The walk from every id is computed once (see ``chains_from_every_id``);
    each pair takes the walk of its supervisor, cut before the emp.
    """
    walks = chains_from_every_id(_materialise(parent_map(history)), broadcast_rows)
    starts = current_rows(history).select("emp", "suprvsr").distinct()
    joined = starts.join(walks, starts["suprvsr"] == walks["id"], "left").select(
        "emp", "suprvsr",
        # A supervisor named only on a row that is not its emp's chosen one has no walk row.
        F.coalesce(F.col("chain"), F.array(F.col("suprvsr"))).alias("chain"))
    at_emp = F.array_position(F.col("chain"), F.col("emp"))
    chain = (
        F.when(_blocked(F.col("suprvsr")), F.array().cast("array<string>"))
        .when(F.coalesce(at_emp, F.lit(0)) > 0, F.slice(F.col("chain"), 1, (at_emp - 1).cast("int")))
        .otherwise(F.col("chain"))
    )
    return joined.select("emp", "suprvsr", chain.alias("chain"))


def rebuild_paths(history: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Recompute suprvsr_hier of every current row from today's reporting lines."""
    chains = supervisor_chains(history, broadcast_rows).select(
        F.col("emp").alias("_emp"), F.col("suprvsr").alias("_sup"),
        F.array_join(F.col("chain"), "-").alias("_rebuilt"),
    )
    cur = F.col("rpt_end_dt") == F.lit("9999-12-31").cast("date")
    joined = history.join(
        chains,
        cur & history["emp"].eqNullSafe(chains["_emp"]) & history["suprvsr"].eqNullSafe(chains["_sup"]),
        "left",
    )
    return joined.select(
        "emp", "grade", "rpt_st_dt", "rpt_end_dt", "suprvsr",
        F.when(cur, F.col("_rebuilt")).otherwise(F.col("suprvsr_hier")).alias("suprvsr_hier"),
    )


def stale_paths(history: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Current rows whose stored path differs from the rebuilt one (NULL differs from '')."""
    chains = supervisor_chains(history, broadcast_rows).select(
        F.col("emp").alias("_emp"), F.col("suprvsr").alias("_sup"),
        F.array_join(F.col("chain"), "-").alias("rebuilt"),
    )
    cur = current_rows(history)
    joined = cur.join(chains, cur["emp"].eqNullSafe(chains["_emp"]) & cur["suprvsr"].eqNullSafe(chains["_sup"]))
    return joined.where(~F.col("suprvsr_hier").eqNullSafe(F.col("rebuilt"))).select(
        "emp", "rpt_st_dt", "suprvsr", F.col("suprvsr_hier").alias("stored"), "rebuilt"
    )


def org_depth(history: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Levels above every current employee and the top of its reporting line."""
    chosen = parent_map(history)
    chains = supervisor_chains(history, broadcast_rows)
    joined = chosen.join(
        chains, chosen["_id"].eqNullSafe(chains["emp"]) & chosen["_parent"].eqNullSafe(chains["suprvsr"])
    )
    size = F.size("chain")
    return joined.select(
        F.col("_id").alias("emp"),
        size.cast("bigint").alias("levels"),
        F.when(size > 0, F.element_at(F.col("chain"), -1)).alias("top"),
    )


def subtree_members(history: DataFrame, root: str) -> DataFrame:
    """Everyone currently reporting to ``root`` at any depth, with the fewest levels between.

    A breadth-first walk down from ``root``: level k+1 holds the employees whose
    current rows name someone at level k, less everyone already reached.
    """
    cur = _materialise(current_rows(history).select("emp", "suprvsr"))
    if cur.where(F.col("emp") == F.lit(root)).isEmpty():
        return cur.sparkSession.createDataFrame([], "emp string, level bigint")
    visited = _materialise(cur.sparkSession.createDataFrame([(root,)], "emp string"))
    frontier = visited
    levels = []
    level = 0
    while True:
        level += 1
        reached = cur.join(frontier.select(F.col("emp").alias("suprvsr")), "suprvsr", "left_semi")
        reached = reached.select("emp").distinct()
        nxt = reached.join(visited, reached["emp"].eqNullSafe(visited["emp"]), "left_anti")
        nxt = _materialise(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt.withColumn("level", F.lit(level).cast("bigint")))
        visited = _materialise(visited.unionByName(nxt))
        frontier = nxt
    if not levels:
        return cur.sparkSession.createDataFrame([], "emp string, level bigint")
    result = levels[0]
    for part in levels[1:]:
        result = result.unionByName(part)
    return result


def _trim_to_loops(edges: DataFrame) -> DataFrame:
    """Drop, level by level, edges that cannot lie on a loop.

    An edge whose source has no incoming edge, or whose target has no outgoing
    edge, is on no loop.  Each pass is two semi-joins; the driver only compares
    row counts.
    """
    n = edges.count()
    while True:
        srcs = edges.select(F.col("src").alias("dst"))
        # distinct first: a supervisor named by a third of all edges becomes one row
        dsts = edges.select(F.col("dst").alias("src")).distinct()
        trimmed = _materialise(edges.join(srcs, "dst", "left_semi").join(dsts, "src", "left_semi"))
        m = trimmed.count()
        if m == n:
            return trimmed
        edges, n = trimmed, m


def _colour_forward(edges: DataFrame) -> DataFrame:
    """Per node (id), the least id that reaches it along ``edges`` (itself included).

    Label propagation: each pass offers the colours that changed in the previous
    pass to their successors and keeps the least.  Only changed nodes send, and
    the offers are reduced by a partial min before their shuffle.
    """
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    colour = _materialise(nodes.select("id", F.col("id").alias("colour")))
    frontier = colour
    while True:
        offers = (
            edges.join(frontier.select(F.col("id").alias("src"), "colour"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("colour").alias("_offer"))
        )
        improved = F.coalesce(F.col("_offer") < F.col("colour"), F.lit(False))
        stepped = _materialise(colour.join(offers, "id", "left").select(
            "id",
            F.when(improved, F.col("_offer")).otherwise(F.col("colour")).alias("colour"),
            improved.alias("_changed"),
        ))
        colour = stepped.drop("_changed")
        frontier = stepped.where("_changed").drop("_changed")
        if frontier.isEmpty():
            return colour


def _components_of_roots(edges: DataFrame, colour: DataFrame) -> DataFrame:
    """For every colour, the nodes of that colour that reach its root (the node whose id is the colour).

    The root is the least id reaching any node of its colour, so it is the least
    member of its strongly connected component, and the component is exactly the
    set of same-coloured nodes that reach the root.  A backward breadth-first
    walk from all roots at once finds them.  Returns id, group_id.
    """
    coloured = edges.join(colour.select(F.col("id").alias("src"), F.col("colour").alias("_cs")), "src").join(
        colour.select(F.col("id").alias("dst"), F.col("colour").alias("_cd")), "dst")
    inner = _materialise(coloured.where(F.col("_cs") == F.col("_cd")).select("src", "dst", F.col("_cs").alias("group_id")))
    members = _materialise(colour.where(F.col("id") == F.col("colour")).select("id", F.col("colour").alias("group_id")))
    frontier = members
    while True:
        reached = (
            inner.join(frontier.select(F.col("id").alias("dst"), "group_id"), ["dst", "group_id"])
            .select(F.col("src").alias("id"), "group_id")
            .distinct()
            .join(members.select("id"), "id", "left_anti")
        )
        reached = _materialise(reached)
        if reached.isEmpty():
            return members
        members = _materialise(members.unionByName(reached))
        frontier = reached


def _double_runs(edges: DataFrame) -> DataFrame:
    """Where the run of every id with exactly one edge in and one out leads.

    Such ids form runs between the others, and plain loops.  By pointer
    doubling, each round joins an id's stretch of the run with the one that
    follows, so a run or loop of n ids takes about log2(n) rounds.  Returns per
    id: nxt, the id after the run; tail, the run's last id; and least, the
    smallest id of the stretch.  On a plain loop looped is true, and least is
    the loop's smallest id: once a round closes no run and lowers no least,
    every stretch has gone round its loop.
    """
    outwards = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_n"), F.min("dst").alias("nxt"))
    inwards = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    single = outwards.where(F.col("_n") == 1).join(inwards.where(F.col("_n") == 1), "id", "left_semi").select("id", "nxt")
    known = single.select(F.col("id").alias("nxt"), F.lit(True).alias("_known"))
    runs = _materialise(single.join(known, "nxt", "left").select(
        "id", "nxt", F.col("id").alias("tail"), F.col("id").alias("least"),
        F.col("_known").isNotNull().alias("looped"), F.lit(True).alias("_changed")))
    while True:
        still_open, changed = runs.agg(F.count_if("looped"), F.count_if("_changed")).first()
        if not still_open or not changed:
            return runs.drop("_changed")
        ahead = runs.select(*[F.col(c).alias(f"_a_{c}") for c in ("id", "nxt", "tail", "least", "looped")])
        stepped = runs.where("looped").join(ahead, F.col("nxt") == F.col("_a_id")).select(
            "id",
            F.col("_a_nxt").alias("nxt"),
            F.col("_a_tail").alias("tail"),
            F.least("least", "_a_least").alias("least"),
            F.col("_a_looped").alias("looped"),
            (~F.col("_a_looped") | (F.col("_a_least") < F.col("least"))).alias("_changed"),
        )
        runs = _materialise(runs.where(~F.col("looped")).withColumn("_changed", F.lit(False)).unionByName(stepped))


def find_reporting_cycles(history: DataFrame) -> DataFrame:
    """Employees whose current reporting line loops back to them, grouped by loop.

    The loops are the strongly connected components of the current reporting
    graph that hold an edge.  Edges that cannot lie on a loop are trimmed first.
    Plain loops are found by pointer doubling, which also contracts the runs
    between ids with several edges to one edge each.  In what is left, each
    round colours the ids with the least one reaching them, collects every
    colour's component by a backward walk from its root, and removes the
    components found.  No step pairs up the members of a loop.
    """
    edges = _materialise(
        current_rows(history)
        .where(F.col("emp").isNotNull() & F.col("suprvsr").isNotNull())
        .select(F.col("emp").alias("src"), F.col("suprvsr").alias("dst"))
        .distinct()
    )
    self_loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"))
    edges = _trim_to_loops(edges)
    runs = _double_runs(edges)
    between = runs.where(~F.col("looped"))
    entered = between.select(F.col("id").alias("dst"), F.col("nxt").alias("_end"), "tail")
    contracted = _materialise(
        edges.join(runs.select(F.col("id").alias("src")), "src", "left_anti")
        .join(entered, "dst", "left")
        .select("src", F.coalesce("_end", "dst").alias("dst"), "tail")
    )
    members = runs.where("looped").select("id", F.col("least").alias("group_id"))
    edges = contracted.select("src", "dst").distinct()
    while not edges.isEmpty():
        components = _components_of_roots(edges, _colour_forward(edges))
        # A run lies on a loop if both its ends belong to the same component.
        ends = contracted.where(F.col("tail").isNotNull()).join(components.withColumnRenamed("id", "src"), "src").join(
            components.select(F.col("id").alias("dst"), F.col("group_id").alias("_end_group")), "dst")
        on_loops = ends.where(F.col("group_id") == F.col("_end_group")).select("tail", "group_id")
        members = members.unionByName(components).unionByName(between.join(on_loops, "tail").select("id", "group_id"))
        done = components.select("id")
        remaining = (
            edges.join(done.select(F.col("id").alias("src")), "src", "left_anti")
            .join(done.select(F.col("id").alias("dst")), "dst", "left_anti")
        )
        edges = _trim_to_loops(_materialise(remaining))
    sizes = members.groupBy("group_id").agg(F.min("id").alias("_least"), F.count(F.lit(1)).cast("bigint").alias("group_size"))
    # One row per loop; broadcast (after a count check) so a loop holding a
    # third of all members is not joined in one task.
    sized = members.join(_sized(_materialise(sizes), DEFAULT_BROADCAST_ROWS), "group_id")
    looped = sized.where(F.col("group_size") >= 2).unionByName(
        sized.where(F.col("group_size") == 1).join(self_loops, "id", "left_semi").select(*sized.columns)
    )
    return looped.select(F.col("id").alias("emp"), F.col("_least").alias("group_id"), "group_size")
