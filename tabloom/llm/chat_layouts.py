"""Normalise chat records of mixed layouts into turns, using only built-in Spark functions.

A record's fingerprint is the hash of its populated discriminator paths. Each distinct fingerprint
is resolved once to a declarative layout that specifies which fields hold the roles and texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tabloom.functions.columns import collection_literal, quoted

# Each discriminator path is either populated or not, so there are at most 2^16 fingerprints.
MAX_DISCRIMINATOR_PATHS = 16


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, whose text is the non-empty `paths` joined by blank lines."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class RoleTaggedTurns:
    """Turns whose role is read from a field; `a[].b` is field `b` of each element of array `a`."""

    role_path: str
    text_path: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role_path, self.text_path


@dataclass(frozen=True)
class Layout:
    """A field mapping for records that populate all the discriminator paths in `telling`.

    `position` is the field that orders the records of a multi-record conversation.
    """

    name: str
    telling: tuple[str, ...]
    parts: tuple[FixedRoleTurn | RoleTaggedTurns, ...]
    position: str | None = None


_SYSTEM_TURN = FixedRoleTurn("system", ("system",))
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, RoleTaggedTurns("messages[].role", "messages[].content")),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            RoleTaggedTurns(
                "conversations[].from",
                "conversations[].value",
                {"human": "user", "gpt": "assistant", "bot": "assistant"},
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input", "context")),
            FixedRoleTurn("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "question",
        ("question.text",),
        (
            FixedRoleTurn("user", ("question.title", "question.text")),
            FixedRoleTurn("assistant", ("answer.text",)),
        ),
    ),
    Layout(
        "turn_rows", ("conv_id",), (RoleTaggedTurns("role", "text"),), position="turn"
    ),
)


def parse_records(json_text: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Parse a JSON line into a struct of all fields the layouts use; missing fields are null."""
    paths = {path for layout in layouts for part in layout.parts for path in part.paths}
    paths |= {
        path
        for layout in layouts
        for path in (*layout.telling, layout.position)
        if path
    }
    return F.from_json(
        json_text, _build_schema([path.split(".") for path in sorted(paths)])
    )


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each `fingerprint` with its `paths`, `n_records` and first matching `layout`.

    `layout` is null if no layout matches.
    """
    paths = _FieldResolver(records.schema).filled(layouts)
    layout_matches = [
        F.when(
            F.size(F.array_except(F.lit(list(layout.telling)), "paths")) == 0,
            layout.name,
        )
        for layout in layouts
    ]
    return (
        records.groupBy(F.xxhash64(paths).alias("fingerprint"), paths.alias("paths"))
        .agg(F.count("*").alias("n_records"))
        .withColumn("layout", F.coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn: `conv_id`, record `position`, `part` index, `role` and `text`.

    Null roles and texts become empty strings, and duplicate records produce duplicate turns.
    Records with a null ID or no matching layout are dropped; `detect_layouts` counts the latter.
    Columns that the matched layout doesn't use are ignored. Empty input gives empty output.
    """
    resolver = _FieldResolver(records.schema)
    layout_lookup = detect_layouts(records, layouts).select("fingerprint", "layout")
    candidates = [resolver.read(layout).alias(layout.name) for layout in layouts]
    matched = F.coalesce(
        *[
            F.when(F.col("layout") == layout.name, F.col("as")[layout.name])
            for layout in layouts
        ]
    )
    return (
        records.select(
            F.col(quoted(id_column)).alias("conv_id"),
            F.xxhash64(resolver.filled(layouts)).alias("fingerprint"),
            F.struct(*candidates).alias("as"),
        )
        .filter(F.col("conv_id").isNotNull())
        .join(F.broadcast(layout_lookup), "fingerprint")
        .select(
            "conv_id",
            matched["position"].alias("position"),
            F.posexplode(matched["turns"]).alias("part", "turn"),
        )
        .select("conv_id", "position", "part", "turn.role", "turn.text")
    )


class _FieldResolver:
    """Resolves field paths to column expressions; paths not in the schema are treated as null."""

    def __init__(self, schema: StructType) -> None:
        self._known = {
            path
            for column in schema
            for path in _leaf_paths(column.name, column.dataType)
        }

    def filled(self, layouts: Sequence[Layout]) -> Column:
        """Return the sorted discriminator paths that are populated in a record."""
        discriminators = sorted({path for layout in layouts for path in layout.telling})
        if len(discriminators) > MAX_DISCRIMINATOR_PATHS:
            raise ValueError(
                f"the layouts have more than {MAX_DISCRIMINATOR_PATHS} telling paths"
            )
        populated = [
            F.when(F.size(F.array_compact(self._values(path))) > 0, path)
            for path in discriminators
        ]
        return F.array_compact(F.array(*populated))

    def read(self, layout: Layout) -> Column:
        position = F.get(self._values(layout.position), 0).try_cast("bigint")
        turns = F.concat(
            *[F.coalesce(self._turns(part), F.array()) for part in layout.parts]
        )
        return F.struct(position.alias("position"), turns.alias("turns"))

    def _turns(self, part: FixedRoleTurn | RoleTaggedTurns) -> Column:
        if isinstance(part, FixedRoleTurn):
            values = F.array_compact(
                F.array(*[F.get(self._values(path), 0) for path in part.paths])
            )
            text = F.array_join(F.array_remove(values, ""), "\n\n")
            return F.when(
                F.size(values) > 0, F.array(_make_turn(F.lit(part.role), text))
            )
        role_map = collection_literal(dict(part.renamed), "map<string,string>")
        return F.zip_with(
            self._values(part.role_path),
            self._values(part.text_path),
            lambda role, text: _make_turn(
                F.coalesce(F.try_element_at(role_map, role), role), text
            ),
        )

    def _values(self, path: str | None) -> Column:
        """Return the values at a path as a string array, wrapping a scalar as a single element."""
        if path not in self._known:
            return F.array().cast("array<string>")
        value = F.col(
            ".".join(quoted(segment.removesuffix("[]")) for segment in path.split("."))
        )
        values = value if "[]" in path else F.array(value)
        return F.coalesce(values.cast("array<string>"), F.array())


def _make_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _leaf_paths(name: str, data_type: DataType) -> list[str]:
    if "." in name:
        return []
    if isinstance(data_type, ArrayType):
        return _leaf_paths(f"{name}[]", data_type.elementType)
    if isinstance(data_type, StructType):
        return [
            f"{name}.{path}"
            for child in data_type
            for path in _leaf_paths(child.name, child.dataType)
        ]
    return [name]


def _build_schema(paths: list[list[str]]) -> DataType:
    if not any(paths):
        return StringType()
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths if path):
        child_type = _build_schema(
            [path[1:] for path in paths if path[:1] == [segment]]
        )
        data_type = ArrayType(child_type) if segment.endswith("[]") else child_type
        fields.append(StructField(segment.removesuffix("[]"), data_type))
    return StructType(fields)
