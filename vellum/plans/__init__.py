"""Jobs that chain the operators over a folder of tables and write their outputs."""
