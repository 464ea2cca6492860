"""Reports on the marts: the weekly dashboard, workload and topic insights, and customer satisfaction."""
