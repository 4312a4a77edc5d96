"""Each batch job equals its reference SQL run in DuckDB over the same tables."""

import pytest

from roomtrace.plans import batch as B
from roomtrace.plans import jobs as J
from roomtrace.plans import reference_sql as S
from tests.support import assert_same_rows, data_dir, duckdb_rows

CASES = {
    "ingest_measurements": (B.ingest_measurements, S.INGEST_MEASUREMENTS),
    "ingest_readings": (B.ingest_readings, S.INGEST_READINGS),
    "ingest_assignments": (B.ingest_assignments, S.INGEST_ASSIGNMENTS),
    "ingest_rooms": (B.ingest_rooms, S.INGEST_ROOMS),
    "unpack_room_log": (B.unpack_room_log, S.UNPACK_ROOM_LOG),
    "attach_room": (B.attach_room, S.ATTACH_ROOM),
    "routed_readings": (B.routed_readings, S.ROUTED_READINGS),
    "dropped_readings": (B.dropped_readings, S.DROPPED_READINGS),
    "unassigned_sensors": (B.unassigned_sensors, S.UNASSIGNED_SENSORS),
    "routed_room_averages": (B.routed_room_averages, S.ROUTED_ROOM_AVERAGES),
    "routed_room_value_history": (B.routed_room_value_history, S.ROUTED_ROOM_VALUE_HISTORY),
    "routed_running_room_average": (B.routed_running_room_average,
                                    S.ROUTED_RUNNING_ROOM_AVERAGE),
    "room_sensor_breakdown": (B.room_sensor_breakdown, S.ROOM_SENSOR_BREAKDOWN),
    "room_averages": (B.room_averages, S.ROOM_AVERAGES),
    "room_value_history": (B.room_value_history, S.ROOM_VALUE_HISTORY),
    "running_room_average": (B.running_room_average, S.RUNNING_ROOM_AVERAGE),
    "average_for_room": (B.average_for_room, S.AVERAGE_FOR_ROOM),
    "current_assignments": (B.current_assignments, S.CURRENT_ASSIGNMENTS),
    "room_for_sensor": (B.room_for_sensor, S.ROOM_FOR_SENSOR),
    "lookup_rooms": (B.lookup_rooms, S.LOOKUP_ROOMS),
    "unregistered_rooms": (B.unregistered_rooms, S.UNREGISTERED_ROOMS),
    "rooms_without_data": (B.rooms_without_data, S.ROOMS_WITHOUT_DATA),
    "room_average_report": (B.room_average_report, S.ROOM_AVERAGE_REPORT),
    "reject_summary": (B.reject_summary, S.REJECT_SUMMARY),
    "routed_vs_log_reconciliation": (B.routed_vs_log_reconciliation,
                                     S.ROUTED_VS_LOG_RECONCILIATION),
    "sensor_moves": (B.sensor_moves, S.SENSOR_MOVES),
    "vacated_rooms": (B.vacated_rooms, S.VACATED_ROOMS),
    "sensors_by_room": (B.sensors_by_room, S.ASSIGNMENT_REGISTRY_SYNC),
    "room_registry": (B.room_registry, S.ROOM_REGISTRY_SYNC),
    "sensor_room_lookup_service": (B.sensor_room_lookup_service, S.SENSOR_ROOM_LOOKUP_SERVICE),
    "room_average_lookup_service": (B.room_average_lookup_service,
                                    S.ROOM_AVERAGE_LOOKUP_SERVICE),
    "measurement_readings": (B.measurement_readings, S.MEASUREMENT_INTAKE),
    "measurement_room_means": (B.measurement_room_means, S.MEASUREMENT_ROOM_AVERAGES),
    "reading_arrival_lag": (B.reading_arrival_lag, S.READING_ARRIVAL_LAG),
    "retried_readings": (B.retried_readings, S.RETRIED_READINGS),
    "log_producer_retries": (B.log_producer_retries, S.LOG_PRODUCER_RETRIES),
    "sensor_silence": (B.sensor_silence, S.SENSOR_SILENCE),
    "room_activity_by_hour": (B.room_activity_by_hour, S.ROOM_ACTIVITY_BY_HOUR),
    "room_registry_changes": (B.room_registry_changes, S.ROOM_REGISTRY_CHANGES),
    "sensor_stints": (B.sensor_stints, S.SENSOR_STINTS),
    "room_data_gaps": (B.room_data_gaps, S.ROOM_DATA_GAPS),
    "outlier_readings": (B.outlier_readings, S.OUTLIER_READINGS),
    "id_variants": (B.id_variants, S.ID_VARIANTS),
    "republish_room_log": (J.republish_room_log, S.REPUBLISH_ROOM_LOG),
    "backfill_dropped_readings": (J.backfill_dropped_readings, S.BACKFILL_DROPPED_READINGS),
    "restated_room_averages": (J.restated_room_averages, S.RESTATED_ROOM_AVERAGES),
    "room_occupancy_timeline": (B.room_occupancy_timeline, S.ROOM_OCCUPANCY_TIMELINE),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
