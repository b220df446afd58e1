SELECT carrier, service, divisor, contract_divisor, overbilled_lines, hits FROM @divisor_verdicts(all_lines)
