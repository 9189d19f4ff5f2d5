-- The size of the frame, and of a sample that has no target per brand.
SELECT count(*) AS frame_n, if(frame_n >= 50000, 50000, (frame_n + 4) // 5) AS n FROM sampling_frame
