"""Declared schemas of the trace tables.

Types are fixed here and never inferred: times and ids are 64-bit
(``LongType``), codes and indexes ``IntegerType``, normalised resource
amounts ``DoubleType``.  Columns are listed in file order, which is also the
field order of the headerless CSV files of the older trace.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()

RESOURCES = T.StructType([T.StructField("cpus", D), T.StructField("memory", D)])
CPU_ONLY = T.StructType([T.StructField("cpus", D)])


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    # older trace
    "machine_events": _struct(("time", L), ("machine_id", L), ("event_type", I),
                              ("platform_id", S), ("cpus", D), ("memory", D)),
    "machine_attributes": _struct(("time", L), ("machine_id", L), ("attribute_name", S),
                                  ("attribute_value", S), ("attribute_deleted", B)),
    "job_events": _struct(("time", L), ("missing_info", I), ("job_id", L), ("event_type", I),
                          ("user_name", S), ("scheduling_class", I), ("job_name", S),
                          ("logical_job_name", S)),
    "task_events": _struct(("time", L), ("missing_info", I), ("job_id", L), ("task_index", I),
                           ("machine_id", L), ("event_type", I), ("user_name", S),
                           ("scheduling_class", I), ("priority", I), ("cpu_request", D),
                           ("memory_request", D), ("disk_request", D),
                           ("different_machines", B)),
    "task_constraints": _struct(("time", L), ("job_id", L), ("task_index", I),
                                ("comparison_operator", I), ("attribute_name", S),
                                ("attribute_value", S)),
    "task_usage": _struct(("start_time", L), ("end_time", L), ("job_id", L), ("task_index", I),
                          ("machine_id", L), ("cpu_rate", D), ("canonical_memory", D),
                          ("assigned_memory", D), ("unmapped_page_cache", D),
                          ("total_page_cache", D), ("max_memory", D), ("disk_io_time", D),
                          ("local_disk_space", D), ("max_cpu_rate", D), ("max_disk_io_time", D),
                          ("cycles_per_instruction", D), ("memory_accesses_per_instruction", D),
                          ("sample_portion", D), ("aggregation_type", B),
                          ("sampled_cpu_usage", D)),
    # newer trace
    "machine_events_2019": _struct(("time", L), ("machine_id", L), ("type", I),
                                   ("platform_id", S), ("switch_id", S), ("capacity", RESOURCES)),
    "machine_attributes_2019": _struct(("time", L), ("machine_id", L), ("name", S),
                                       ("value", S), ("deleted", B)),
    "collection_events": _struct(("time", L), ("type", I), ("collection_id", L),
                                 ("collection_type", I), ("collection_name", S),
                                 ("collection_logical_name", S), ("user", S),
                                 ("alloc_collection_id", L), ("parent_collection_id", L),
                                 ("start_after_collection_ids", T.ArrayType(L)),
                                 ("max_per_machine", I), ("max_per_switch", I),
                                 ("missing_type", I), ("priority", I), ("scheduler", I),
                                 ("scheduling_class", I), ("vertical_scaling", I)),
    # ``type`` is kept as the raw text: exports mix digits and upper-case labels
    "instance_events": _struct(("time", L), ("type", S), ("collection_id", L),
                               ("instance_index", I), ("machine_id", L),
                               ("alloc_collection_id", L), ("alloc_instance_index", I),
                               ("collection_type", I), ("missing_type", I), ("priority", I),
                               ("scheduling_class", I), ("resource_request", RESOURCES),
                               ("constraint", S)),
    "instance_usage": _struct(("start_time", L), ("end_time", L), ("collection_id", L),
                              ("instance_index", I), ("machine_id", L),
                              ("alloc_collection_id", L), ("alloc_instance_index", I),
                              ("collection_type", I), ("average_usage", RESOURCES),
                              ("maximum_usage", RESOURCES), ("random_sample_usage", CPU_ONLY),
                              ("assigned_memory", D), ("page_cache_memory", D),
                              ("cycles_per_instruction", D),
                              ("memory_accesses_per_instruction", D), ("sample_rate", D),
                              ("cpu_usage_distribution", T.ArrayType(D)),
                              ("tail_cpu_usage_distribution", T.ArrayType(D))),
}

TRACE_2011 = ("machine_events", "machine_attributes", "job_events", "task_events",
              "task_constraints", "task_usage")
TRACE_2019 = ("machine_events_2019", "collection_events", "instance_events", "instance_usage")

# Columns documented as mandatory (never null) in the trace format.
MANDATORY: dict[str, tuple[str, ...]] = {
    "job_events": ("time", "job_id", "event_type"),
    "task_events": ("time", "job_id", "task_index", "event_type", "priority"),
    "machine_events": ("time", "machine_id", "event_type"),
    "machine_attributes": ("time", "machine_id", "attribute_name", "attribute_deleted"),
    "task_constraints": ("time", "job_id", "task_index", "comparison_operator", "attribute_name"),
    "task_usage": ("start_time", "end_time", "job_id", "task_index", "machine_id"),
    "machine_events_2019": ("time", "machine_id", "type"),
    "machine_attributes_2019": ("time", "machine_id", "name", "deleted"),
    "collection_events": ("time", "type", "collection_id"),
    "instance_events": ("time", "type", "collection_id", "instance_index"),
    "instance_usage": ("start_time", "end_time", "collection_id", "instance_index", "machine_id"),
}


def schema_of(table: str) -> T.StructType:
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown trace table {table!r}; known: {sorted(SCHEMAS)}") from None
