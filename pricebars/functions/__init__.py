"""Column expressions, and the small numpy helpers of the few steps that SQL cannot express."""
