"""A visit fact that grows as visits land, and waits for patients not yet registered.

Landed lines and patient extracts arrive as two streams that share one query,
so that a visit and its patient can't pass each other unseen. Each micro-batch
loads its visits as ``VisitIngestStream`` does and looks up their clinic, day,
doctor and procedure. A visit whose patient has been listed in an extract enters
the fact; any other waits, for as long as it takes.

Every table gets one batch per micro-batch, named by it, and the fact comes
last. Its batch holds the visits that enter and, without a time of entry, those
that wait after it, so patients are looked up once. A micro-batch that is run again after a stop finds what it wrote and
starts from the same waiting visits, so each visit enters once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinic_warehouse.operators import facts
from clinic_warehouse.plans.warehouse import WarehouseBuild
from clinic_warehouse.schemas import OPERATIONAL
from clinic_warehouse.sources.store import TableStore
from clinic_warehouse.streaming import visit_stream

FACT, KNOWN = "visit_fact", "known_patients"
VISIT_SCHEMA = (
    "file_name string, line_no int, landed_at timestamp_ntz, DateKey int, ClinicKey bigint, PatientID bigint, "
    "DoctorKey bigint, ProcedureKey bigint, ProcedureVisitCharge decimal(19,4)"
)
FACT_SCHEMA = f"{VISIT_SCHEMA}, entered_at timestamp_ntz"
KNOWN_SCHEMA = "ID bigint, known_at timestamp_ntz"


def patient_extracts_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Full patient extracts as a stream from Parquet files added to ``path``, oldest first."""
    return (
        spark.readStream.schema(OPERATIONAL["patient_snapshots"]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    )


class VisitFactStream:
    """The growing fact in ``store``; ``build`` holds the dimensions and the visits table to start from."""

    def __init__(self, build: WarehouseBuild, store: TableStore):
        self.spark = build.spark
        self.build = build
        self.store = store
        self.visits = visit_stream.VisitIngestStream(build.spark, build.sources["visits"], store)

    def _appended(self, table: str, schema: str) -> DataFrame:
        rows = self.store.read_appended(table, schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def _matched(self, visits: DataFrame) -> DataFrame:
        """Newly landed visits with the keys of all dimensions but the patient's; others are dropped."""
        names = ("DimClinics", "DimDates", "DimDoctors", "DimProcedures")
        self.build.prepare(names)
        clinics, dates, doctors, procedures = map(self.build.dim, names)
        landed = ["file_name", "line_no", "landed_at"]
        matched = facts.match_visits(visits, clinics, dates, None, doctors, procedures, more=landed)
        columns = facts.fact_visit_columns()[1:]
        return facts.fact_visit_rows(matched).select(*landed, *columns).withColumnRenamed("PatientKey", "PatientID")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of landed ``line``s and extracted ``patient``s."""
        epoch = visit_stream.epoch_name(batch_id)
        if self.store.find_batch(FACT, epoch):
            return
        self.visits.process(batch.filter("line IS NOT NULL").select("line.*"), batch_id)
        landed = self.store.read(self.store.find_batch(visit_stream.APPENDED, epoch))

        listed = batch.filter("patient IS NOT NULL").groupBy("patient.ID").agg(F.min("patient.SnapshotDate").alias("day"))
        new = listed.join(self._appended(KNOWN, KNOWN_SCHEMA), "ID", "left_anti")
        self.store.append(new.select("ID", F.col("day").cast("timestamp_ntz").alias("known_at")), KNOWN, batch=epoch)

        candidates = self._matched(landed)
        before = self.store.find_batch(FACT, visit_stream.epoch_name(batch_id - 1))
        if before:
            candidates = candidates.unionByName(self._waiting_in(before))
        known = self._appended(KNOWN, KNOWN_SCHEMA)
        entered_at = F.when(F.col("known_at").isNotNull(), F.greatest("landed_at", "known_at"))
        looked_up = candidates.join(known, F.col("PatientID") == F.col("ID"), "left")
        self.store.append(looked_up.withColumn("entered_at", entered_at).drop("ID", "known_at"), FACT, batch=epoch)

    def start(self, lines: DataFrame, patients: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run over both streams; a restart with the same ``checkpoint`` goes on where it stopped."""
        line, patient = (F.struct(*stream.columns) for stream in (lines, patients))
        both = lines.select(line.alias("line")).unionByName(patients.select(patient.alias("patient")), allowMissingColumns=True)
        return visit_stream.start_batches(both, self.process, checkpoint, FACT, available_now)

    def fact(self) -> DataFrame:
        """The visits that have entered."""
        return self._appended(FACT, FACT_SCHEMA).filter("entered_at IS NOT NULL")

    def _waiting_in(self, batch: str) -> DataFrame:
        return self.store.read(batch).filter("entered_at IS NULL").drop("entered_at")

    def waiting(self) -> DataFrame:
        """The visits that still wait for their patient."""
        batches = self.store.batches(FACT)
        return self._waiting_in(batches[-1]) if batches else self.spark.createDataFrame([], VISIT_SCHEMA)
