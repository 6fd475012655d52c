"""``DataFrame -> DataFrame`` audit operators, with no hard-coded source table or column names."""
