"""Job entry points. Each reads the source tables from ``data_dir`` and returns a DataFrame.

Jobs that write tables accept an ``output_dir``. If it is omitted, they write to a new temporary
directory in the workspace, which exists until the application ends.
"""
