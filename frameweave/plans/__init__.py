"""The named jobs, one module per input domain; each job takes (spark, data_dir)."""
