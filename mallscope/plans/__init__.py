"""Pipeline jobs. Each reads tables from a workspace, applies operators and overwrites its output partitions."""
