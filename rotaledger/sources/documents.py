"""Read and write JSON Lines documents without collecting a large array into a single row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from rotaledger.operators.joins import lookup
from rotaledger.operators.ordering import with_row_number
from rotaledger.sources.folders import Folder, materialize, materialized
from rotaledger.sources.schemas import parse_schema, select_and_cast
from rotaledger.sources.stored import StoredTable, Version

# An array with this many elements takes about 1 MB.
ROW_ELEMENTS = 10_000


class JsonDocuments(StoredTable):
    """A table with one JSON line per key: flat header columns followed by an array of flat structs.

    The first header column is the key. The first element field is the array's sort key, and must
    be non-null and unique within the array. Any JSON reader can read a version's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        header_schema: str,
        name: str,
        element_schema: str,
    ) -> None:
        super().__init__(spark, path, "json")
        self._head = header_schema
        self._name = name
        self._element = element_schema
        self._head_names, self._element_names = (
            parse_schema(ddl).names for ddl in (header_schema, element_schema)
        )
        self._key, self._order = self._head_names[0], self._element_names[0]

    def write_lists(
        self, headers: DataFrame, elements: DataFrame, row_elements: int = ROW_ELEMENTS
    ) -> None:
        """Write one JSON line for each header that has elements with a matching key.

        Arrays of up to `row_elements` elements are collected into a row. A larger array is sorted
        on disk and streamed in fragments to its own single-line file, with no trailing newline.
        Both paths produce byte-identical lines.
        """
        headers = select_and_cast(headers, self._head)
        element_struct = struct(*self._element_names).cast(parse_schema(self._element))
        sort_key = col("_element")[self._order]
        bounds = F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
        with materialized(
            elements.select(self._key, element_struct.alias("_element"))
        ) as keyed_elements:
            sizes = keyed_elements.groupBy(self._key).agg(
                count("*").alias("_size"), *bounds
            )
            oversized = materialize(sizes.filter(col("_size") > row_elements))
            arrays = (
                keyed_elements.join(oversized, self._key, "left_anti")
                .filter(isnotnull(self._key))
                .groupBy(self._key)
                .agg(sort_array(collect_list("_element")).alias(self._name))
            )
            with self.writing(headers.join(arrays, self._key)) as staged:
                staged.note["streamed"] = self._stream(
                    headers.join(oversized, self._key), keyed_elements, staged
                )

    def read_elements(self, index_column: str) -> DataFrame:
        """Return one row per element: its header columns, 1-based `index_column` and own fields."""
        [version] = self.live_versions()
        reader = self._spark.read.schema(version.schema)
        elements = (
            reader.json(version.path, mode="FAILFAST", pathGlobFilter="part-*")
            .select(
                *self._head_names, posexplode(self._name).alias("_place", "_element")
            )
            .withColumn("_place", col("_place") + 1)
        )
        if version.note["streamed"]:
            elements = elements.unionByName(self._streamed_elements(version))
        position = col("_place").cast("int").alias(index_column)
        return elements.select(*self._head_names, position, "_element.*")

    def _stream(
        self, headers: DataFrame, keyed_elements: DataFrame, staged: Version
    ) -> int:
        """Write each header's document to its own file and return the number of files.

        Spark's text writer appends a separator to every row, so each fragment's closing brace is
        used as the separator.
        """
        if not (file_count := headers.count()):
            return 0
        sort_key = col("_element")[self._order]
        document_prefix = concat(
            _to_unclosed_json(struct(*self._head_names)), lit(f',"{self._name}":[')
        )
        fragment = concat(
            when(sort_key == col("_first"), document_prefix).otherwise(","),
            _to_unclosed_json(col("_element")),
            when(sort_key == col("_last"), "}]").otherwise(""),
        )
        (
            lookup(
                keyed_elements,
                with_row_number(headers, [], [self._key], "_file"),
                [self._key],
                "inner",
            )
            .select("_file", sort_key.alias("_place"), fragment.alias("fragment"))
            .repartitionById(file_count, col("_file").cast("int") - 1)
            .sortWithinPartitions("_place")
            .select("fragment")
            .write.mode("append")
            .text(staged.path, lineSep="}")
        )
        # Rename the text files so that readers filtering on `*.json` do not miss them.
        folder = Folder(self._spark, staged.path)
        for file_index, [name] in enumerate(sorted(folder.matching("part-*.txt"))):
            folder.name_draft(name, f"line-{file_index:05d}.json")
        return file_count

    def _streamed_elements(self, version: Version) -> DataFrame:
        """Parse streamed files by splitting on the element prefix, which no JSON string contains."""
        element_prefix = f'{{"{self._order}":'
        json_options = {"mode": "FAILFAST"}
        fragments = self._spark.read.text(
            version.path, lineSep=element_prefix, pathGlobFilter="line-*"
        )
        fragments = fragments.selectExpr(
            "value",
            "_metadata.file_name AS _file",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _row",
        )
        is_header = col("value").startswith("{")
        header = from_json(concat("value", lit("]}")), self._head, json_options)
        headers = fragments.filter(is_header).select("_file", inline(array(header)))
        element_json = concat(
            lit(element_prefix), regexp_replace("value", r"(,|\]\})\z", "")
        )
        return (
            with_row_number(
                fragments.filter(~is_header), ["_file"], ["_split", "_row"], "_place"
            )
            .join(headers, "_file")
            .withColumn(
                "_element", from_json(element_json, self._element, json_options)
            )
            .select(*self._head_names, "_place", "_element")
        )


def _to_unclosed_json(fields: Column) -> Column:
    return regexp_replace(to_json(fields), r"\}\z", "")
