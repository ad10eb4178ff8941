"""Job execution utilities: staging of intermediate results, broadcast decisions and concurrent actions."""
