"""Column expressions: local time, row keys, JSON members and protobuf decoding."""
