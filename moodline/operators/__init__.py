"""DataFrame -> DataFrame operators.  None collects input rows to the driver."""
