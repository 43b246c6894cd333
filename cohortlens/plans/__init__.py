"""Runnable queries and jobs: functions of ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``purchase_lines.parquet``,
``replay_phases.parquet``, ``scaler_params.parquet``, ...). Each function
returns a lazy DataFrame; jobs also write their outputs.
"""
