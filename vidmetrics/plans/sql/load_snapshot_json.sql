FROM ${sound_lines}
