"""Jobs as DataFrame compositions: capacity, usage, throughput, growth, baseline, forecast, quality, telemetry."""
