"""Column expressions for money, calendar arithmetic, JSON text and validation rules."""
