SELECT DISTINCT * FROM lineage_log
