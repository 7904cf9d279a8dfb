"""Standard reports. Cube-based reports accept the directory of a processed cube or any source."""
