"""Column expressions: Java string rules and UTC time labels."""
