"""DataFrame -> DataFrame operators: conform, control, history, marts, insights, monitoring, profiling."""
