SELECT object_path, folder, table_name, version_ts, time_source FROM gold_versions
