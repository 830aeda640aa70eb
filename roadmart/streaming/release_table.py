"""A table of current rows that takes in releases one at a time and rewrites only what they touch.

Applying a release adds a folder with its rows and one entry of the log that
names it; until then no reader sees them. Readers keep the newest rows of each
key. After a number of releases the added rows are merged into the table's
parts, which are ranges of keys. Crash ids begin with the year of the crash, so
a release touches the parts of few years and leaves the files of all others.

Every log entry holds the whole state, so a restart reads the last one and goes
on from there. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadmart.streaming.versions import file_system, remove_folder

#: Ids in one part (one year's crashes), and releases that are merged into the parts together.
IDS_PER_PART, MERGE_EVERY = 10**13, 48


@dataclass
class State:
    """The steps applied so far, the folder of each part, and the folders added since the last merge."""

    steps: list[str] = field(default_factory=list)
    parts: dict[str, str] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)


class ReleaseTable:
    """`newest` keeps, among several rows of a key, those of its newest release."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, newest: Callable[[DataFrame], DataFrame],
                 key: str = "crash_id", ids_per_part: int = IDS_PER_PART, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.schema, self.newest = spark, root.rstrip("/"), schema, newest
        self.key, self.ids_per_part, self.merge_every = key, ids_per_part, merge_every
        self.number, self.state = self._last_entry()
        self._made: list[str] = []
        self._replaced: list[str] = []

    def _last_entry(self) -> tuple[int, State]:
        path, fs = file_system(self.spark, f"{self.root}/log")
        numbers = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        last = max((int(n) for n in numbers if n.isdigit()), default=0)
        if not last:
            return 0, State()
        entry, _ = file_system(self.spark, f"{self.root}/log/{last:012d}")
        with_text = fs.open(entry)
        try:
            return last, State(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(with_text, "UTF-8")))
        finally:
            with_text.close()

    def _log(self, state: State) -> None:
        """Write the next entry under another name first: an entry is there whole or not at all."""
        name = f"{self.root}/log/{self.number + 1:012d}"
        path, fs = file_system(self.spark, name)
        draft, _ = file_system(self.spark, f"{self.root}/log/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(asdict(state)), "utf-8"))
        out.close()
        if not fs.rename(draft, path):
            raise FileExistsError(f"another writer has written {name}")
        self.number, self.state = self.number + 1, state

    def _new_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}-{uuid.uuid4().hex[:12]}"

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The newest rows of every key."""
        folders = [*self.state.parts.values(), *self.state.added]
        return self.newest(self._read(folders)) if folders else self._read(folders)

    def stage(self, rows: DataFrame, steps: dict[str, object], step_column: str) -> dict[str, str]:
        """Write the rows of several steps, each into its own folder, without applying any. `steps` gives each step's value in the column.

        One job does it for all; a step with very many rows is split among tasks.
        """
        folder = self._new_folder("added")
        chosen = rows.where(F.col(step_column).isin(list(steps.values()))).select(*self.schema.fieldNames())
        instant = F.unix_micros(step_column).alias("step")
        chosen.withColumn("step", instant).hint("rebalance", "step").write.partitionBy("step").parquet(folder)
        return {step: f"{folder}/step={step}" for step in steps}

    def apply(self, step: str, folder: str) -> None:
        """Make one staged step part of the table. A step that was applied before changes nothing."""
        if step in self.state.steps:
            return
        self._made.append(folder)
        self._log(State([*self.state.steps, step], self.state.parts, [*self.state.added, folder]))
        if len(self.state.added) >= self.merge_every:
            self.merge()

    def merge(self) -> None:
        """Merge the added rows into the parts they touch; all other parts keep their files."""
        part = F.expr(f"`{self.key}` div {self.ids_per_part}").cast("string")
        added = self._read(self.state.added)
        touched = sorted(r[0] for r in added.select(part).distinct().collect())
        old = [self.state.parts[p] for p in touched if p in self.state.parts]
        folder = self._new_folder("parts")
        merged = self.newest(self._read(old + self.state.added)).withColumn("part", part)
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        replaced = old + self.state.added
        new = {p: f"{folder}/part={p}" for p in touched}
        self._log(State(self.state.steps, {**self.state.parts, **new}, []))
        self._made += new.values()
        # Readers may still use the state before this one. Only folders of this run are deleted.
        for path in set(self._replaced) & set(self._made):
            remove_folder(self.spark, path)
        self._replaced = replaced
