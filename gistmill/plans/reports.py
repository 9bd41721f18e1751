"""Progress events and reports emitted by a running job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from gistmill.operators.statistics import STATISTICS
from gistmill.plans.settings import Settings
from gistmill.sources.tables import create_small_table

_STATISTICS_SCHEMA = (
    "output_name STRING, measure_name STRING, article_count BIGINT, "
    "mean_value DOUBLE, stddev_value DOUBLE, min_value INT, max_value INT"
)


@dataclass(frozen=True)
class OutputReport:
    """Report for one output, with statistics for each length metric and preview rows where available."""

    path: str
    reused: bool = False
    lengths: Mapping[str, Mapping[str, float | None]] = field(default_factory=dict)
    preview: Sequence[Row] = ()

    @property
    def article_count(self) -> int | None:
        """The number of articles in the output, or None if it is not an article dataset."""
        return next((stats["count"] for stats in self.lengths.values()), None)

    def __str__(self) -> str:
        lines = [f"{'Kept' if self.reused else 'Wrote'} {self.path}"]
        if self.lengths:
            lines += [f"Articles: {self.article_count}", *self._length_table()]
        lines += [" | ".join(map(str, page)) for page in self.preview]
        return "\n".join(lines)

    def _length_table(self) -> list[str]:
        table = [["statistic", *self.lengths]]
        table += [
            [name, *(_format_number(stats[name]) for stats in self.lengths.values())]
            for name in STATISTICS
        ]
        widths = [max(map(len, column)) for column in zip(*table)]
        return [
            "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
            for row in table
        ]


@dataclass(frozen=True)
class RunStarted:
    """Emitted before a run reads its input."""

    settings: Settings

    def __str__(self) -> str:
        return f"[settings]\n{self.settings.to_properties()}"


@dataclass(frozen=True)
class OutputStarted:
    """Emitted when a run starts processing an output."""

    name: str
    path: str

    def __str__(self) -> str:
        return f"[{self.name}] {self.path}"


@dataclass(frozen=True)
class OutputFinished:
    """Emitted when an output is complete, whether newly written or reused."""

    name: str
    report: OutputReport

    def __str__(self) -> str:
        return f"{self.report}\n"


@dataclass(frozen=True)
class RunReport:
    """Final report for a dump run: its settings, per-output reports and elapsed time."""

    settings: Settings
    outputs: Mapping[str, OutputReport]
    elapsed_seconds: float

    def __str__(self) -> str:
        return f"Elapsed seconds: {self.elapsed_seconds:.1f}"


# Events sent to a run's listener, in emission order. Printing them in sequence produces the run log.
ProgressEvent = RunStarted | OutputStarted | OutputFinished | RunReport
ProgressListener = Callable[[ProgressEvent], object]


def reported_statistics(
    spark: SparkSession, events: Iterable[ProgressEvent]
) -> DataFrame:
    """Return one row of statistics per length metric for each output finished so far."""
    rows = [
        (event.name, metric, *(stats[statistic] for statistic in STATISTICS))
        for event in events
        if isinstance(event, OutputFinished)
        for metric, stats in event.report.lengths.items()
    ]
    return create_small_table(spark, rows, _STATISTICS_SCHEMA)


def _format_number(value: float | None) -> str:
    if value is None:
        return "-"
    return f"{value:.3f}" if isinstance(value, float) else str(value)
