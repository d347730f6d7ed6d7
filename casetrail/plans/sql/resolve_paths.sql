WITH {paths}
SELECT * EXCLUDE (piece) FROM paths
