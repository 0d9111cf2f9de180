"""Jobs that write data: loads, table maintenance, and publishing reports and exports."""
