"""Input readers and decoders, all with explicit schemas."""
