"""Jobs over a study namespace, each a function of (spark, source_dir[, target_dir])."""
