"""Declared schemas of the stored tables and the layout of a connection record."""

# The fields of a connection record in file order (the KDD Cup 1999 layout), with stored types.
CONNECTION_FIELDS = {
    "duration": "int",
    "protocol_type": "string",
    "service": "string",
    "flag": "string",
    "src_bytes": "bigint",
    "dst_bytes": "bigint",
    "land": "int",
    "wrong_fragment": "int",
    "urgent": "int",
    "hot": "int",
    "num_failed_logins": "int",
    "logged_in": "int",
    "num_compromised": "int",
    "root_shell": "int",
    "su_attempted": "int",
    "num_root": "int",
    "num_file_creations": "int",
    "num_shells": "int",
    "num_access_files": "int",
    "num_outbound_cmds": "int",
    "is_host_login": "int",
    "is_guest_login": "int",
    "conn_count": "int",
    "srv_count": "int",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "int",
    "dst_host_srv_count": "int",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
    "label": "string",
}
NUMERIC_FIELDS = tuple(
    name for name, dtype in CONNECTION_FIELDS.items() if dtype != "string"
)
CATEGORY_FIELDS = ("protocol_type", "service", "flag")
# The seven fields shown in reports, and the three features used to train the basic classifier.
CORE_FIELDS = (
    "duration",
    "protocol_type",
    "service",
    "src_bytes",
    "dst_bytes",
    "flag",
    "label",
)
TRAFFIC_FEATURES = ("duration", "src_bytes", "dst_bytes")

LINES_SCHEMA = (
    "line_id bigint, file_id bigint, line_no bigint, line string, arrived_at timestamp"
)
RATINGS_SCHEMA = (
    "rating_id bigint, movie_id bigint, rating int, user_id bigint, rated_at timestamp"
)
POINTS_SCHEMA = (
    "point_id bigint, source_id bigint, x double, y double, arrived_at timestamp"
)
CONNECTIONS_SCHEMA = (
    "conn_id bigint, sensor_id bigint, logged_at timestamp, arrived_at timestamp, "
    + (", ".join(f"{name} {dtype}" for name, dtype in CONNECTION_FIELDS.items()))
)

TABLE_SCHEMAS = {
    "prose_lines": LINES_SCHEMA,
    "integer_lines": LINES_SCHEMA,
    "salary_lines": LINES_SCHEMA,
    "point_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "connection_lines": LINES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "points": POINTS_SCHEMA,
    "connections": CONNECTIONS_SCHEMA,
    "start_centroids": "set_name string, cluster_id bigint, x double, y double",
    "watch_words": "list_name string, word string",
}
