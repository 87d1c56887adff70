"""Profile every JSON path in use to detect schema drift and fields that staging ignores."""

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.operators.frames import summarize
from wardhouse.staging.resources import whole_resources

# Two nested loops of this length cover the parser's maximum depth, and short-circuit when no containers remain.
_DEPTH_SEQUENCE = "sequence(1, 32)"


def _mask_json_values(json_text: str) -> str:
    """Build SQL that replaces string values with empty strings and numbers with 0 in compact JSON.

    Keys, strings and numbers are marked with a tab, which compact JSON never contains. The markers
    for numbers become 0 and the rest are removed.
    """
    string_tail_pattern = r'(?:[^"\\]++|\\.)*+"'
    token_pattern = (
        f'("{string_tail_pattern}:)|("){string_tail_pattern}|[-0-9][-+.\\w]*+'
    )
    marked_json = rf"regexp_replace({json_text}, r'{token_pattern}', '$1$2$2\t')"
    return rf"""replace(replace(replace({marked_json}, '":\t', '":'), '"\t', '"'), '\t', '0')"""


def _node_struct(path: str, value: str) -> str:
    return f"struct({path} AS path, {value} AS value, {fhir.json_kind(value)} AS kind)"


def _expand_level(level: str) -> str:
    """Build SQL for one breadth-first step: expand the pending containers in `level` and collect scalars as leaves."""
    member = _node_struct("concat_ws('.', node.path, member.key)", "member.value")
    element = _node_struct("node.path || '[]'", "element")
    object_children = f"transform({fhir.members('node.value')}, member -> {member})"
    array_children = f"transform({fhir.elements('node.value')}, element -> {element})"
    children = f"flatten(transform({level}.open, node -> IF(node.kind = 'object', {object_children}, {array_children})))"
    is_container = "child.kind IN ('object', 'array')"
    leaves = f"transform(filter(children, child -> NOT {is_container}), child -> child.kind || ' ' || child.path)"
    next_level = f"struct(filter(children, child -> {is_container}) AS open, concat({level}.leaves, {leaves}) AS leaves)"
    return f"transform(array({children}), children -> {next_level})[0]"


def _extract_leaf_paths(resource: str) -> str:
    """Build SQL that lists every leaf of a VARIANT object as a `<JSON type> <path>` string."""
    state_type = "struct<open array<struct<path string, value variant, kind string>>, leaves array<string>>"
    initial_state = f"CAST(struct(array(struct(NULL, {resource}, 'object')), array()) AS {state_type})"
    inner_loop = f"aggregate({_DEPTH_SEQUENCE}, upper, (level, step) -> IF(size(level.open) = 0, level, {_expand_level('level')}))"
    return f"aggregate({_DEPTH_SEQUENCE}, {initial_state}, (upper, lap) -> IF(size(upper.open) = 0, upper, {inner_loop})).leaves"


def profile_fields(bundles_df: DataFrame) -> DataFrame:
    """Count leaves and the resources containing them per source system, resource type, path and JSON type.

    Most resources share their structure with many others, so they are first grouped by masked JSON.
    Each distinct structure is then traversed breadth-first within its row.
    """
    group_keys = ["source_system", "resource_type"]
    # A number that overflows a double is serialized as a string, so its resource is traversed without masking.
    overflow_leaves_expr = f"IF(contains(text, 'Infinity'), {_extract_leaf_paths('whole')}, NULL) AS expanded"
    resources_df = whole_resources(bundles_df).selectExpr("*", "to_json(whole) AS text")
    masked_df = resources_df.selectExpr(
        *group_keys, f"{_mask_json_values('text')} AS skeleton", overflow_leaves_expr
    )
    leaf_paths_df = summarize(
        masked_df, masked_df.columns, copies="count(*)"
    ).selectExpr(
        *group_keys,
        "copies",
        f"sort_array(coalesce(expanded, {_extract_leaf_paths('parse_json(skeleton)')})) AS leaves",
    )
    flagged_leaves_expr = "transform(leaves, (leaf, place) -> struct(leaf, leaf IS DISTINCT FROM get(leaves, place - 1)))"
    exploded_df = leaf_paths_df.selectExpr(
        "*", f"inline_outer({flagged_leaves_expr}) AS (leaf, is_first)"
    ).where("leaf IS NOT NULL")
    aggregations = {
        "leaf_count": "sum(copies)",
        "resource_count": "sum(IF(is_first, copies, 0))",
    }
    counts_df = summarize(exploded_df, [*group_keys, "leaf"], **aggregations)
    return counts_df.selectExpr(
        *group_keys,
        "substr(leaf, instr(leaf, ' ') + 1) AS path",
        "substring_index(leaf, ' ', 1) AS json_type",
        "leaf_count",
        "resource_count",
    )
