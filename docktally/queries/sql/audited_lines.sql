FROM @audit_of(all_lines)
